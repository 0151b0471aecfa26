"""All credentials in this module are synthetic test data."""

import random
from collections import Counter
from hashlib import sha256

from airledger.llm import jobs, secrets
from tests.comparison import get_physical_plan
from tests.llm import brute_force
from tests.llm.samples import make_documents_df, index_by_id, read_sample_texts

ACCESS = "AKIA" + "MADEUP00" * 2
RANDOM = "Made/Up1" * 5
HEX = "0123456789abcdef"


def findings(spark, texts: list[str], **options) -> list[list[tuple[str, str]]]:
    rows_by_id = index_by_id(
        secrets.scan_secrets(
            make_documents_df(spark, dict(enumerate(texts))), **options
        )
    )
    return [
        [
            (finding.kind, text[finding.start : finding.end])
            for finding in rows_by_id[doc_id].findings
        ]
        for doc_id, text in enumerate(texts)
    ]


def test_high_confidence_findings_match_brute_force(spark):
    rng = random.Random(6)
    fragments = [
        "token",
        "PassWord",
        "api_key",
        "ſecret",
        "=",
        " : ",
        '"',
        "\n\n",
        "😀",
        "AKIA",
        "X7" * 7,
        "abc123",
        HEX,
    ]
    texts = {
        doc_id: "".join(rng.choices(fragments, k=rng.randint(0, 40)))
        for doc_id in range(300)
    }
    texts |= {
        -1: None,
        -2: "token=secret: longer_than_twelve",
        -3: "token=elevenchars",
        -4: "token==elevenchars",
    }
    rows_by_id = index_by_id(secrets.scan_secrets(make_documents_df(spark, texts)))
    assert {
        doc_id: [
            (finding.kind, finding.start, finding.end)
            for finding in row.findings
            if finding.kind in ("assign", "access", "hex")
        ]
        for doc_id, row in rows_by_id.items()
    } == {doc_id: brute_force.sure_secrets(text) for doc_id, text in texts.items()}


def test_weak_candidates_require_complementary_match_in_same_scope(spark):
    cases = {
        f"see {RANDOM} here": [],
        f"{ACCESS} {RANDOM}": [("access", ACCESS), ("random", RANDOM)],
        f"{ACCESS}\n \n{RANDOM}": [("access", ACCESS)],
        "user=ann host=db.example.org": [],
        f"pwd=tiger {RANDOM}": [],
        "😀 user=ann\npwd=tiger": [("account", "user=ann"), ("password", "pwd=tiger")],
        "[one]\nuser=ann\n[two]\npwd=tiger\n": [],
        "pwd=tiger;server=db.example.org:1433": [
            ("password", "pwd=tiger"),
            ("host", "server=db.example.org:1433"),
        ],
        "mysql://ann:tiger@db.example.org/shop": [
            ("url_login", "//ann:tiger"),
            ("url_host", "@db.example.org"),
        ],
        "user=ann password=longer_than_twelve": [
            ("account", "user=ann"),
            ("assign", "password=longer_than_twelve"),
        ],
        f"user={RANDOM}": [],
    }
    assert dict(zip(cases, findings(spark, list(cases)))) == cases


def test_candidates_link_within_max_distance_at_any_offset(spark):
    layouts = [(offset, gap) for offset in range(12) for gap in (1, 9, 10, 11, 25)]
    actual = findings(
        spark,
        [f"{' ' * offset}user=ann{' ' * gap}pwd=tiger" for offset, gap in layouts],
        reach=10,
    )
    assert [len(linked) for linked in actual] == [
        2 if gap <= 10 else 0 for _, gap in layouts
    ]


def test_redaction_masks_only_merged_finding_spans(spark):
    repeat_count = 3000
    texts = {
        1: f'é😀 token = "{HEX}" and {ACCESS}',
        2: "plain",
        3: None,
        4: f"{HEX}\n",
        5: f"x {HEX} " * repeat_count,
    }
    docs_df = make_documents_df(spark, texts).selectExpr("*", "-1 AS n_chars")
    expected = {1: 'é😀 ***" and ***', 4: "***\n", 5: "x *** " * repeat_count}
    assert index_by_id(secrets.redact_secrets(docs_df, mask="***")) == {
        doc_id: (
            (doc_id, expected[doc_id], len(expected[doc_id]))
            if doc_id in expected
            else (doc_id, text, -1)
        )
        for doc_id, text in texts.items()
    }


def test_sample_report_matches_brute_force_without_python_udfs(spark, sample_dir):
    report_df = jobs.secret_spans(spark, sample_dir)
    assert "Arrow" not in get_physical_plan(
        report_df
    ) and "Python" not in get_physical_plan(report_df)
    rows_by_id = index_by_id(report_df)
    for doc_id, text in read_sample_texts(sample_dir).items():
        expected, row = brute_force.sure_secrets(text), rows_by_id.pop(doc_id)
        counts = Counter(kind for kind, _, _ in expected)
        expected_spans = [":".join(map(str, finding)) for finding in expected]
        assert row[1:4] == (counts["assign"], counts["access"], counts["hex"])
        assert row.base_sha256 == sha256(",".join(expected_spans).encode()).hexdigest()
        assert set(expected_spans) <= set(row.spans.split(","))
    assert not rows_by_id
