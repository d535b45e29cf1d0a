"""All personal data here is made up for the tests."""

import re

import pytest
from pyspark.sql import functions as F

from barwright.llm import pseudonyms as ps

KEY = b"0123456789abcdef"


@pytest.mark.parametrize("size", [1, 2, 7, 100, 1000])
def test_permutes_within_the_range(size):
    assert sorted(ps.permute(i, size, KEY, b"") for i in range(size)) == list(range(size))


@pytest.mark.parametrize(
    "value, form",
    [
        ("4111 1111 1111 1111", r"\d{4} \d{4} \d{4} \d{4}"),
        ("+1 (884) 555-0549", r"\+1 \(\d{3}\) \d{3}-\d{4}"),
        ("92.234.12.76", r"\d+\.\d+\.\d+\.\d+"),
        ("2021-02-28", r"\d{4}-\d\d-\d\d"),
        ("123-45-6789", r"\d{3}-\d\d-\d{4}"),
        ("GB82 WEST 1234 5698 7654 32", r"GB\d\d [A-Z]{4} \d{4} \d{4} \d{4} \d\d"),
        ("ab.12@mail.example.com", r"[a-z]{2}\.\d\d@[a-z]{4}\.[a-z]{7}\.[a-z]{3}\.example"),
    ],
)
def test_equal_values_get_one_pseudonym_of_their_format(value, form):
    text, count = ps.replace_all(f"first {value}, then {value} again", KEY)
    found = re.fullmatch(f"first ({form}), then ({form}) again", text)
    assert count == 2 and found and found[1] == found[2] != value
    assert ps.replace_all(value, b"another key 1234")[0] != found[1]


def test_pseudonyms_are_valid():
    for i in range(50):
        card = next(c for n in range(10) if ps.is_card(c := f"41111111111{i:04}{n}"))
        assert ps.is_card(ps.pseudonym("card", card, KEY))
    assert ps.account_check(ps.pseudonym("account", "GB82 WEST 1234 5698 7654 32", KEY)) == 1


@pytest.mark.parametrize(
    "spellings",
    [
        ["4111111111111111", "4111 1111 1111 1111", "4111-1111-1111-1111"],
        ["GB82 WEST 1234 5698 7654 32", "GB82WEST12345698765432"],
        ["+1 (569) 555-6633", "(569) 555-6633", "569-555-6633", "569.555.6633", "1-569-555-6633", "+15695556633"],
        ["+44 20 7946 0958", "+442079460958", "+44-20-7946-0958"],
        ["Ab.Cd@Mail.Example.com", "ab.cd@mail.example.com"],
    ],
)
def test_spellings_of_one_value_share_a_pseudonym(spellings):
    new = [ps.replace_all(x, KEY)[0] for x in spellings]
    assert all(a != b for a, b in zip(new, spellings))
    assert all(re.sub(r"\w", "x", a).startswith(re.sub(r"\w", "x", b)) for a, b in zip(new, spellings))
    assert len({ps.bare(x).lower()[-10:] for x in new}) == 1


def test_forms_of_one_date_share_a_pseudonym():
    new = [ps.replace_all(x, KEY)[0] for x in ("1980-12-25", "25.12.1980", "25/12/1980", "12/25/1980")]
    year, month, day = new[0].split("-")
    assert new[1:] == [f"{day}.{month}.{year}", f"{day}/{month}/{year}", f"{month}/{day}/{year}"]


def test_neighbours_are_told_apart():
    text = "call +1 (569) 555-6633 4111111111111111 10.1.2.3 now"
    assert ps.replace_all(text, KEY)[1] == 3


def test_dates_with_the_day_first_are_replaced():
    days = [f"{d}/{m:02}/{y}" for d in range(13, 29) for m in range(1, 13) for y in (1980, 2024)]
    new = [ps.replace_all(day, KEY)[0] for day in days]
    assert all(re.fullmatch(r"(1[3-9]|2\d|3[01])/(0\d|1[0-2])/\d{4}", x) for x in new)
    assert len(set(new)) == len(days) and all(a != b for a, b in zip(new, days))
    assert ps.replace_all("31/02/1980 and 13/13/1980", KEY)[1] == 0


@pytest.mark.parametrize("account", ["ES91 2100 0418 4502 0005 1332", "ES9121000418450200051332", "BE68 5390 0754 7034", "AT61 1904 3002 3457 3201"])
def test_accounts_are_found_before_other_words(account):
    alone, _ = ps.replace_all(account, KEY)
    assert alone != account
    for after in (" BIC", " BANK", " 12", " SWIFT CODE"):
        assert ps.replace_all(f"to {account}{after}", KEY) == (f"to {alone}{after}", 1)
    card = "4111 1111 1111 1111"
    assert ps.replace_all(f"{account} {card}", KEY) == (f"{alone} {ps.pseudonym('card', card, KEY)}", 2)
    assert ps.replace_all(f"XY13 {account}", KEY) == (f"XY13 {alone}", 1)


def test_clean_texts_stay(spark):
    texts = [None, "", "no data", "4111111111111112 has a wrong check digit", "300.1.1.1", "2021-02-30", "é" * 50_000 + " 7"]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    found = docs.select("doc_id", ps.pseudonymized(F.col("text"), KEY).alias("new")).orderBy("doc_id").collect()
    assert [r.new.text for r in found] == texts and {r.new.replaced for r in found} == {0}
