"""All personal values here are made up for the tests."""

import re

import pytest
from pyspark.sql import functions as F

from taxilens.llm.pseudonyms import NUMBER_START, PATTERNS, permuted_digits, personal_values, pseudonym, pseudonymise


def replace(spark, texts, key="k"):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return [(r["text"], r["n_replaced"]) for r in pseudonymise(docs, key).orderBy("doc_id").collect()]


def luhn_ok(number):
    digits = [int(d) for d in number if d.isdigit()][::-1]
    return sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(digits)) % 10 == 0


def test_each_format_is_permuted(spark):
    numbers = spark.range(10_000).select(F.lpad(F.col("id").cast("string"), 4, "0").alias("n"))
    assert numbers.select(permuted_digits(F.col("n"), "t", "k")).distinct().count() == 10_000
    days = spark.range(0, 73_000, 7).select(F.date_add(F.lit("1900-01-01").cast("date"), F.col("id").cast("int")).cast("string").alias("d"))
    moved = days.select(pseudonym("date", F.col("d"), "k").alias("d")).distinct()
    assert moved.count() == days.count() and moved.where("d rlike '^(19|20)..-..-..$'").count() == days.count()


def test_values_keep_their_format_and_links(spark):
    value = "{0} +1 (743) 555-3824, 4111111111111111, 4111-1111-1111-1112, 227.5.221.1, 2024-02-29, 29.02.2024, jo.do@mail.example.com."
    (first, n), (second, _) = replace(spark, [value.format("é"), value.format("b")])
    assert n == 6 and "4111-1111-1111-1112" in first and first[1:] == second[1:] and first != value.format("é")
    shape = lambda text: re.sub(r"\d", "9", re.sub(r"\S+@", "@", re.sub(r"\d+\.\d+\.\d+\.\d+", "IP", text)))
    assert shape(first) == shape(value.format("é"))
    cards = re.findall(r"\d{16}|\d{4}-\d{4}-\d{4}-\d{4}", first)
    assert [luhn_ok(card) for card in cards] == [True, False]
    assert replace(spark, [value.format("é")], key="other")[0][0] != first


def test_values_of_many_countries_are_replaced(spark):
    values = [
        "+49 30 1234567", "+33 1 23 45 67 89", "+442079460958", "0049 30 1234567", "01 23 45 67 89", "030/1234567",
        "12/31/1990", "31/12/1990", "3.5.1990", "31 December 1990", "May 3, 1990", "3. März 1990", "1 de enero de 1990",
        "DE89370400440532013000", "DE89 3704 0044 0532 0130 00", "GB82 WEST 1234 5698 7654 32",
        "3782 822463 10005", "6304000000000000000", "6304 0000 0000 0000 000",
    ]
    found = [text for text, _ in replace(spark, [f"at {value}, and" for value in values])]
    assert [n for _, n in replace(spark, values)] == [1] * len(values)
    for value, text in zip(values, found, strict=True):
        digits = re.findall(r"\d+", text)
        assert text != f"at {value}, and" and re.fullmatch(r"at .*\d, and", text) and len(digits) == len(re.findall(r"\d+", value))
    assert found[13][3:-5] == found[14][3:-5].replace(" ", "") and found[15][7:13] == " WEST "
    for text in found[13:16]:
        account = text[3:-5].replace(" ", "")
        assert int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97 == 1
    assert luhn_ok(found[16])


def test_the_shared_start_misses_no_value(spark):
    values = {
        "mail": ["jo@example.com"], "address": ["227.5.221.1"], "date": ["2024-02-29"], "dotted_date": ["29.02.2024"],
        "short_dotted_date": ["3.5.1990"], "month_first_date": ["12/31/1990"], "day_first_date": ["31/12/1990"],
        "worded_date": ["3. März 1990", "May 3, 1990"], "account": ["DE89370400440532013000"],
        "phone": ["(743) 555-3824", "+1 743 555-3824"], "foreign_phone": ["+442079460958", "0049 30 1234567"],
        "area_phone": ["030/1234567"], "social": ["123-45-6789"], "card": ["4111111111111111"],
    }
    assert values.keys() == PATTERNS.keys()
    assert all(re.match(NUMBER_START, value) for kind, own in values.items() if kind != "mail" for value in own)
    assert not re.search(NUMBER_START, "plain words, in lower case; a.b@c_d-e/f")
    words = [value for own in values.values() for value in own]
    texts = [*words, " and ".join(words), "x".join(words), "".join(words), " ".join(reversed(words)), "no value", "a@b", "", None]
    docs = spark.createDataFrame([(text,) for text in texts], "text string")
    plain = F.regexp_extract_all("text", F.lit("|".join(PATTERNS.values())), F.lit(0))
    for found, expected in docs.select(personal_values(F.col("text")), plain).collect():
        assert found == expected


def test_other_text_stays(spark, odd_docs, no_docs):
    texts = [
        "version 3. 2.0. item 12345, 1.2.3.4.5, 2024-02-30", "at 1712345678901 in version 1.2.3.4 or v1.2.3.4",
        "000-00-0000, 666-12-3456, 4111 1111 1111 1112, DE88370400440532013000", "", None,
    ]
    assert replace(spark, texts) == [(text, 0) for text in texts]
    assert pseudonymise(odd_docs, "k").drop("n_replaced").exceptAll(odd_docs).count() == 0
    assert pseudonymise(no_docs, "k").collect() == []
    clashing = spark.createDataFrame([(1, "on 2024-02-29", "a", "b", 9)], "doc_id long, text string, row string, values string, n_replaced long")
    (row,) = pseudonymise(clashing, "k").collect()
    assert row[0] == 1 and row[1] != "on 2024-02-29" and row[2:] == ("a", "b", 1)


def test_social_numbers_stay_valid_and_apart(spark):
    numbers = [f"{area:03}-{group:02}-{serial:04}" for area in (1, 665, 667, 899) for group in (1, 50, 99) for serial in (1, 77, 9999)]
    found = [text for text, _ in replace(spark, numbers)]
    assert len(set(found)) == len(numbers)
    assert all(re.fullmatch(r"(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}", text) for text in found)


def test_a_key_is_needed(odd_docs):
    with pytest.raises(ValueError):
        pseudonymise(odd_docs, "")
