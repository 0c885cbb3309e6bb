"""Tests for PII sanitisation. All names, addresses and numbers are synthetic."""

import hashlib
import random
import re

from pyspark.sql.functions import lit, size

from spokewise.llm.queries import pii_sanitisation
from spokewise.llm.sanitisation import sanitise
from tests.llm.samples import documents, with_conflicting_columns
from tests.support.compare import collect_sorted_rows

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def is_valid(kind, match):
    digits = [int(digit) for digit in reversed(re.findall("[0-9]", match))]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    if kind == "ip":
        return all(int(octet) <= 255 for octet in match.split("."))
    if kind == "card":
        return 13 <= len(digits) <= 19 and luhn_sum % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def reference_spans(text):
    return [
        f"{kind}:{match.start()}:{match.end()}"
        for kind, pattern in PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(kind, match[0])
    ]


def test_entities_match_reference_regexes_on_random_texts(spark, tmp_path):
    fragments = (
        "a@b.c x _ @ . . - + ( ) 0 1 25 256 007 1.2.3.4 4111111111111111 +1 555".split()
    )
    fragments += ["\U0001f600", "é"]
    fragments += [
        " ",
        " ",
        "\n",
        "4111 1111-1111 1111",
        "+49 (30) 123-456",
        "99999999999.1.1.1",
    ]
    rng = random.Random(0)
    texts = [
        None,
        "",
        *("".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(1500)),
    ]
    documents(spark, enumerate(texts)).write.parquet(f"{tmp_path}/documents.parquet")

    actual = collect_sorted_rows(pii_sanitisation(spark, tmp_path))
    assert len(actual) == len(texts)
    for doc_id, *counts, digest, spans in actual:
        expected = reference_spans(texts[doc_id])
        assert re.sub(r",term:.*", "", spans) == ",".join(expected), texts[doc_id]
        assert counts == [
            sum(span.startswith(kind) for span in expected) for kind in PATTERNS
        ]
        assert digest == hashlib.sha256(",".join(expected).encode()).hexdigest()


def test_identifying_terms_are_generalised_or_removed(spark, as_if_large):
    texts = [
        "\U0001f600 Write to Zyxwort in Thornby: zw@mail.example, once",
        "\ufeffZW@mail.example is ZYXWORT, from Thornby",
        *["Write to those in need, from here: mail is an example"] * 30,
    ]
    docs = documents(spark, enumerate(texts))
    first, second, *others = sorted(sanitise(docs).collect())
    assert first.text == "\U0001f600 Write to  in th*: [EMAIL], "
    assert list(map(tuple, first.spans)) == [
        (11, 18, "term", ""),
        (22, 29, "term", "th*"),
        (31, 46, "email", "[EMAIL]"),
        (48, 52, "term", ""),
    ]
    assert second.text == "\ufeff[EMAIL] is , from th*"
    assert all(row.text == texts[2] and row.spans == [] for row in others)


def test_term_common_in_other_documents_has_lower_disclosure(spark):
    texts = ["Zyxwort 10.0.0.1", "10.0.0.1 Zyxwort", *["Zyxwort"] * 2, *["filler"] * 28]
    docs = documents(spark, enumerate(texts))
    # The term discloses 3 of the IP address's 4 bits of information.
    assert min(sanitise(docs, max_disclosure=0.8).collect()).text == "Zyxwort [IP]"
    generalised = sanitise(
        docs, max_disclosure=0.7, generalise=lambda term: lit("thing")
    )
    assert min(generalised.collect()).text == "thing [IP]"


def test_identifying_term_is_redacted_at_any_distance_from_entity(spark, as_if_large):
    filler = "\U0001f600 and so on, " * 100
    text = f"Thornby {filler} Zyxwort 10.0.0.1 {filler} ZYXWORT"
    result = sanitise(documents(spark, enumerate([text] * 2 + [filler] * 30)))
    assert min(result.collect()).text == f" {filler}  [IP] {filler} "


def test_invalid_match_between_term_and_entity_does_not_prevent_redaction(spark):
    texts = ["Zyxwort, order 1234567890123, card 4111111111111111"] * 2
    texts += ["order 1234567890123, card"] * 30
    result = sanitise(documents(spark, enumerate(texts)))
    assert min(result.collect()).text == ", order 1234567890123, card [CARD]"


def test_term_counts_and_offsets_use_consistent_lowercasing(spark):
    texts = [*["İİ ΟΔΟΣ.Α 10.0.0.1 İİ"] * 2, *["α"] * 30]
    assert (
        min(sanitise(documents(spark, enumerate(texts))).collect()).text == " .Α [IP] "
    )


def test_removes_unique_name_next_to_unique_email(spark):
    docs = documents(
        spark, enumerate(["Write to Zyxwort: zw@mail.example", *["Write to us"] * 30])
    )
    assert min(sanitise(docs).collect()).text == "Write to : [EMAIL]"
    assert (
        min(sanitise(docs, min_documents=2).collect()).text
        == "Write to Zyxwort: [EMAIL]"
    )


def test_term_is_scored_against_every_entity_in_document(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr("spokewise.llm.sanitisation._COMMON_TERMS", 2)
    texts = [
        "Quill Thornby to 2.2.2.2 3.3.3.3",
        *["Thornby to 2.2.2.2"] * 7,
        *["to"] * 24,
    ]
    # No term discloses an address present in every document, but it must not mask disclosure of the others.
    docs = documents(spark, enumerate(f"{text} 1.1.1.1" for text in texts))
    assert [
        text for _, text in collect_sorted_rows(sanitise(docs), "doc_id", "text")
    ] == [
        "  to [IP] [IP] [IP]",
        *[" to [IP] [IP]"] * 7,
        *["to [IP]"] * 24,
    ]


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None),
        (2, ""),
        *[(3, "1.2.3.4 5.6.7.8")] * 2,
        (3, "x"),
        (None, "a 1.2.3.4@b.cd!"),
    ]
    docs = with_conflicting_columns(documents(spark, rows), "spans", "kind")
    assert collect_sorted_rows(sanitise(docs), "doc_id", "text", "kind") == [
        (1, None, "extra"),
        (2, "", "extra"),
        *[(3, "[IP] [IP]", "extra")] * 2,
        (3, "x", "extra"),
        (None, " [IP]!", "extra"),
    ]
    assert sanitise(documents(spark, [])).isEmpty()


def test_redacts_terms_per_row_with_null_and_duplicate_ids(spark, as_if_large):
    rows = [(None, "Zyxwort 10.0.0.1 to zyxwort")] * 2 + [
        (None, "to Quill 10.0.0.2"),
        (None, None),
    ]
    rows += [
        (1, "Vexby, to 10.0.0.3"),
        (1, "to 10.0.0.4"),
        (1, "Jarn 999.0.0.1"),
        (1, ""),
    ]
    result = sanitise(documents(spark, rows + [(2, "to")] * 30)).withColumn(
        "n", size("spans")
    )
    assert collect_sorted_rows(result, "doc_id", "text", "n") == [
        (1, "", 0),
        (1, ", to [IP]", 2),
        (1, "Jarn 999.0.0.1", 0),
        (1, "to [IP]", 1),
        *[(2, "to", 0)] * 30,
        *[(None, " [IP] to ", 3)] * 2,
        (None, "to  [IP]", 2),
        (None, None, 0),
    ]


def test_handles_long_character_runs_and_many_entities(spark):
    many_emails = " ".join(f"u{n}@x.example" for n in range(5000))
    texts = [
        "a" * 500_000 + " @",
        "1" * 500_000,
        "1 " * 200_000,
        "a@" + "b." * 200_000,
        many_emails,
    ]
    actual = collect_sorted_rows(
        sanitise(documents(spark, enumerate(texts))), "doc_id", "text"
    )
    assert [text for _, text in actual] == [
        *texts[:3],
        "[EMAIL].",
        " ".join(["[EMAIL]"] * 5000),
    ]
