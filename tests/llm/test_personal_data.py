"""Tests for rule-based and bootstrapped PII detection. All addresses and numbers are synthetic."""

import random
import re
from hashlib import sha256

from tests.building import make_df
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    make_document,
    make_documents_df,
    make_numbered_documents,
    make_edge_case_rows,
    generate_text,
    read_sample_rows,
)
from wakeline.llm.personal_data import (
    BootstrapConfig,
    find_personal_data,
    redact_personal_data,
)
from wakeline.llm.queries import personal_data_spans

RULES_ONLY_CONFIG = BootstrapConfig(iterations=0)


def extract_digits(value):
    return [int(char) for char in value if char in "0123456789"]


def is_card(value):
    weighted_digits = [
        digit * (1 + i % 2) for i, digit in enumerate(reversed(extract_digits(value)))
    ]
    return (
        16 <= len(weighted_digits) <= 19
        and sum(sum(divmod(x, 10)) for x in weighted_digits) % 10 == 0
    )


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 8 <= len(extract_digits(value)) <= 15,
    ),
}


def reference_rule_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        if re.search("[0-9@]", text or "")
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def test_rules_match_reference_regexes_on_edge_case_and_random_texts(spark):
    rng = random.Random(2)
    fragments = [
        *"a@.-+ ()0𝒜_\n",
        "25",
        "256",
        "0000000000001",
        "a@b.c",
        "1.2.",
        "4111 1111 1111 1111",
        "+4930",
    ]
    rows = (
        make_numbered_documents(
            "".join(rng.choices(fragments, k=40)) for _ in range(500)
        )
        + make_edge_case_rows()
    )
    detections = find_personal_data(
        make_documents_df(spark, rows), bootstrap=RULES_ONLY_CONFIG
    ).collect()
    assert {span.kind for row in detections for span in row.ruled} == set(
        REFERENCE_RULES
    )
    assert_same_rows(
        [(row.doc_id, list(map(tuple, row.ruled))) for row in detections],
        [(row["doc_id"], reference_rule_spans(row["text"])) for row in rows],
    )


def test_redaction_handles_long_tokens_and_many_matches(spark):
    texts = [
        "1" * 200_000,
        "a" * 200_000 + "@",
        "x@" + "a." * 50_000 + "org",
        "é a@b.org " * 20_000,
    ]
    redacted_df = redact_personal_data(
        make_documents_df(spark, make_numbered_documents(texts)),
        bootstrap=RULES_ONLY_CONFIG,
    )
    assert [row.text for row in sorted(redacted_df.collect())] == [
        *texts[:2],
        "[EMAIL]",
        "é [EMAIL] " * 20_000,
    ]


def make_bootstrap_corpus():
    """Return a corpus that needs two bootstrap iterations, and the local phone numbers in it.

    The first iteration learns the context "ring me on" from the seeds and finds the local numbers.
    The second learns "my desk:" from those numbers and finds one more.
    """
    rng = random.Random(3)
    local_numbers = [
        f"555-{'01234567'[: 4 + n % 4]}-{n}{n // 4 * '0'}" for n in range(12)
    ]
    phone_phrases = [f"ring me on +1 202 555 01{n:02d}" for n in range(60)] + [
        f"ring me on {number}" for number in local_numbers
    ]
    phone_phrases += [f"my desk: {number}" for number in [*local_numbers, "ext77-1234"]]
    distractors = [f"order number Z{rng.randrange(10**8, 10**9)}" for _ in range(600)]
    return [
        f"{generate_text(rng, 5)} {phrase} {generate_text(rng, 5)}"
        for phrase in phone_phrases + distractors
    ], local_numbers


def get_discovered_values(texts, detections):
    return {
        (span.kind, texts[row.doc_id][span.start : span.end])
        for row in detections
        for span in row.discovered
    }


def test_each_bootstrap_iteration_discovers_identifiers_missed_by_rules(spark):
    texts, local_numbers = make_bootstrap_corpus()
    for iterations, expected in (
        (1, local_numbers),
        (2, [*local_numbers, "ext77-1234"]),
    ):
        detections_df = find_personal_data(
            make_documents_df(spark, make_numbered_documents(texts)),
            bootstrap=BootstrapConfig(iterations),
        )
        assert get_discovered_values(texts, detections_df.collect()) == {
            ("likely_phone", value) for value in expected
        }


def test_custom_seeds_bootstrap_new_pii_kind(spark):
    member_ids = [f"M{n}-0000{n}" for n in range(10)]
    texts = [f"member id {member_id}" for member_id in member_ids] + [
        f"part {n:09d}" for n in range(100)
    ]
    seeds_df = make_df(
        spark,
        [{"value": member_id, "kind": "member"} for member_id in member_ids[1:]],
        "value string, kind string",
    )
    detections = find_personal_data(
        make_documents_df(spark, make_numbered_documents(texts)),
        seeds_df,
        BootstrapConfig(1),
    ).collect()
    assert get_discovered_values(texts, detections) == {
        ("likely_member", member_id) for member_id in member_ids
    }


def test_redaction_replaces_only_matched_spans_without_python_udfs(spark, capsys):
    expected_redactions = {
        "\ufeff𝒜 jo@example.org,\ufeff 192.0.2.1": "\ufeff𝒜 [EMAIL],\ufeff [IP]",
        "+1 202 555 0100 or 4111-1111-1111-1111.": "[PHONE] or [CARD].",
        "to jo@192.0.2.1.example.org now": "to [EMAIL] now",
    }
    rows = (
        make_numbered_documents(expected_redactions)
        + [make_document(None, next(iter(expected_redactions)))] * 2
        + make_edge_case_rows()
    )
    docs_df = make_documents_df(spark, rows)
    redacted_df = redact_personal_data(docs_df, bootstrap=RULES_ONLY_CONFIG)
    expected = [
        make_document(
            row["doc_id"],
            expected_redactions.get(row["text"], row["text"]),
            row["lang"],
        )
        for row in rows
    ]
    assert redacted_df.dtypes == docs_df.dtypes
    assert_same_rows(
        redacted_df.collect(), make_documents_df(spark, expected).collect()
    )
    redacted_df.explain()
    assert not re.search("Python|Pandas|Arrow", capsys.readouterr().out)


def test_query_matches_reference_regexes_and_finds_no_spans_in_clean_documents(
    spark, sample_dir
):
    results_by_id = {
        row.doc_id: row for row in personal_data_spans(spark, sample_dir).collect()
    }
    for row in read_sample_rows(sample_dir):
        spans, result = reference_rule_spans(row["text"]), results_by_id.pop(
            row["doc_id"]
        )
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        assert list(result[1:5]) == [
            sum(span[0] == kind for span in spans) for kind in REFERENCE_RULES
        ]
        assert result.base_sha256 == sha256(serialized_spans.encode()).hexdigest()
        assert result.spans.startswith(serialized_spans)
        assert not result.spans or re.search("[0-9@]", row["text"])
    assert not results_by_id
