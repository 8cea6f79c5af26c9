"""Test detected secret spans against a Python regex reference. All credentials are fake."""

import random

from pyspark.sql.functions import col, floor

from onblock.llm.secret_scan import BASE_KINDS, scan_secrets
from tests.llm import brute_force
from tests.llm.corpus import collect_by_id, documents, uses_python_workers


def test_base_spans_match_python_regex(spark):
    rng = random.Random(1)
    fragments = [
        "token",
        "SeCreT",
        "api_key",
        "ſecret",
        "=",
        " : ",
        '"',
        "'",
        " ",
        "\n",
        "\U0001f6eb",
    ]
    fragments += [
        "AKIAMADEUP12",
        "QWERTY78",
        "0123abcdef45",
        "abc",
        "é",
        "token=",
        "passwd='",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 60))) for _ in range(400)]
    texts += [None, "", "secret=token:abcdefgh", "a" * 200_000, "token=abcdef " * 5000]
    scanned_df = scan_secrets(documents(spark, enumerate(texts)), kinds=BASE_KINDS)
    assert not uses_python_workers(scanned_df)
    spans = {
        row[0]: [(f.kind, f.start, f.end) for f in row.findings]
        for row in scanned_df.collect()
    }
    assert spans == dict(enumerate(map(brute_force.base_secrets, texts)))
    assert {span[0] for doc_spans in spans.values() for span in doc_spans} == {
        "assign",
        "access",
        "hex",
    }


def test_owner_count_distinguishes_examples_from_live_credentials(spark):
    rows = [(doc_id, "token = q7Zp02mXv", "ann") for doc_id in range(5)]
    rows += [
        (10 + n, "see password: Tut0rialKey", owner) for n, owner in enumerate("abc")
    ]
    rows += [(20, "secret=k3Jd9sLw", "a"), (21, "api_key: 'k3Jd9sLw'", "b")]
    rows += [(30, "token=xxxxxxxx", "a"), (40, "token=h8Gf2dSa", None)]
    docs = documents(spark, rows).withColumn("project", floor(col("doc_id") / 2))
    findings = {
        n: row.findings[0]
        for n, row in collect_by_id(scan_secrets(docs, "project")).items()
    }
    outcomes = {
        n: (findings[n].repositories, findings[n].owners, findings[n].verdict)
        for n in findings
    }
    assert [outcomes[doc_id] for doc_id in range(0, 50, 10)] == [
        (3, 1, "live"),
        (3, 3, "example"),
        (2, 2, "shared"),
        (1, 1, "placeholder"),
        (1, 0, "live"),
    ]


def test_detects_extended_formats_in_duplicate_and_null_id_rows(spark):
    text = "db://me:n0tReal9@host and ghp_" + "Zx9" * 12
    rows = [(1, text), (1, text), (1, "nothing"), (None, text)]
    results = scan_secrets(documents(spark, rows)).collect()
    spans = sorted([(f.kind, f.start, f.end) for f in row.findings] for row in results)
    assert spans == [[]] + [[("url_password", 2, 17), ("prefixed", 26, len(text))]] * 3
