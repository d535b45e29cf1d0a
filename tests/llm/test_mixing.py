from pyspark.sql import functions as F

from barwright.llm import mixing


def plain_targets(sizes, weights=(5, 2, 1), share=1.5, most=2):
    """Share out by weight again and again until no source has too much."""
    sources = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(sources)}
    target, open_, left = {}, set(sources), share * sum(sizes.values())
    while open_:
        unit = left / sum(weight[s] for s in open_)
        full = {s for s in open_ if weight[s] * unit > most * sizes[s]}
        if not full:
            return target | {s: weight[s] * unit for s in open_}
        target |= {s: most * sizes[s] for s in full}
        left -= sum(most * sizes[s] for s in full)
        open_ -= full
    return target


def plain_sainte_lague(votes, seats):
    won = dict.fromkeys(votes, 0)
    for _ in range(seats):
        won[max(votes, key=lambda u: (votes[u] / (2 * won[u] + 1), -u))] += 1
    return won


SIZES = {"a": 9000, "b": 500, "c": 700, "d": 3000, None: 100, "e": 4000, "z": 0}


def test_targets_stop_at_twice_the_source(spark):
    rows = spark.createDataFrame(list(SIZES.items()), "source string, source_size long")
    found = {r.source: r.target for r in mixing.source_targets(rows, (5, 2, 1), 1.5, 2).collect()}
    want = plain_targets(SIZES)
    assert found.keys() == want.keys() and all(abs(found[s] - want[s]) < 1e-6 for s in want)


def test_quotas_are_those_of_handing_out_seat_by_seat(spark):
    groups = {1: ({1: 53.0, 2: 24.0, 3: 23.0}, 10), 2: ({i: float(i * i) for i in range(1, 30)}, 57), 3: ({1: 5.0}, 4), 4: ({1: 0.0, 2: 3.0}, 3)}
    rows = [(g, u, v, seats) for g, (votes, seats) in groups.items() for u, v in votes.items()]
    units = spark.createDataFrame(rows, "g int, u int, v double, seats long")
    found = {(r.g, r.u): r.quota for r in mixing.apportion(units, ["g"], "u", "v", "seats").collect()}
    assert found == {(g, u): n for g, (votes, seats) in groups.items() for u, n in plain_sainte_lague(votes, seats).items()}


def documents(spark):
    sized = [(s, size // 20) for s, size in SIZES.items() for _ in range(20)]
    rows = [(i, s, " ".join(f"w{i}x{k}" for k in range(n)), 1) for i, (s, n) in enumerate(sized)]
    return spark.createDataFrame([*rows, (777, "a", None, 1)], "doc_id long, source string, text string, size int")


def test_sources_come_near_their_targets(spark):
    docs = documents(spark)
    mixed = mixing.mix(docs, block_words=10, shard_words=1500).withColumn("taken", mixing.taken_words())
    assert mixed.count() == docs.count()
    assert mixed.where("taken > 2 * size").count() == 0
    for r in mixed.groupBy("doc.source").agg(F.sum("taken").alias("taken"), F.first("target").alias("target")).collect():
        assert abs(r.taken - r.target) <= 0.02 * r.target + 10


def test_texts_hold_the_taken_words(spark):
    docs = documents(spark)
    mixed = mixing.mix(docs, block_words=10, shard_words=1500)
    texts = mixing.taken_documents(docs, mixed)
    assert texts.columns == docs.columns
    words = texts.select(F.sum(F.size(F.split("text", " ")))).first()[0]
    assert words == mixed.select(F.sum(mixing.taken_words())).first()[0]
    assert mixing.taken_documents(docs, mixing.mix(docs.limit(0))).collect() == []


def test_documents_with_shared_or_missing_ids_are_taken_as_planned(spark):
    """Ids that repeat within and across sources, or are missing, and rows that repeat altogether."""
    rows = [(i % 7 or None, s, " ".join(f"{s}{i}x{k}" for k in range(30))) for s in ("a", "b", "c") for i in range(40)]
    docs = spark.createDataFrame(rows + rows[:5] * 2, "doc_id long, source string, text string")
    mixed = mixing.mix(*mixing.sizes(docs, mixing.row_key().alias("key")), block_words=10).withColumn("taken", mixing.taken_words())
    planned = {r.source: r.taken for r in mixed.groupBy("doc.source").agg(F.sum("taken").alias("taken")).collect()}
    texts = mixing.taken_documents(docs, mixed)
    assert {r.source: r.n for r in texts.groupBy("source").agg(F.sum(F.size(F.split("text", " "))).alias("n")).collect()} == planned
