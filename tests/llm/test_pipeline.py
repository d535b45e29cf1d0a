"""The corpus pipeline from raw documents to packed sequences."""

import random

import corpus_pipeline
from tokenizers import Tokenizer

from barwright.llm import jobs


def test_pipeline_from_end_to_end(spark, tmp_path):
    """Texts, copies and personal data are made up for the test."""
    rng = random.Random(12)
    names = ["".join(rng.choices("aeinorst", k=rng.randint(2, 7))) for _ in range(300)]
    texts = [" ".join(rng.choices(names, k=80)) for _ in range(40)]
    rows = [(i, t, "en", "ab"[i % 2]) for i, t in enumerate(texts)]
    rows += [(100, texts[3], "en", "a"), (None, texts[3], "en", "a"), (101, None, None, "b"), (102, "12 !", None, "b")]
    rows += [(103, f"Write to jane.doe@example.com, {texts[0][::-1]}", "en", "a")]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").write.parquet(f"{tmp_path}/documents.parquet")
    docs, counts = spark.read.parquet(f"{tmp_path}/documents.parquet"), []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, str(tmp_path))
        assert out.columns == docs.columns, name
        out.write.parquet(f"{tmp_path}/{name}.parquet")
        docs = spark.read.parquet(f"{tmp_path}/{name}.parquet")
        counts.append(docs.count())
    assert counts[:3] == [43, 41, 41]  # two without a language, then two copies
    assert docs.where("text like '%jane.doe@example.com%'").count() == 0
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    library = Tokenizer.from_str(jobs.tokenizer_text("word_bpe_49k.json"))
    tokens = sum(len(library.encode(r.text or "", add_special_tokens=False).ids) + 1 for r in docs.collect())
    # Pseudonyms differ from run to run without a key, and their tokens with them.
    assert abs(sum(r.length for r in packed) - tokens) <= 20
