# All addresses, numbers and credentials in this file are synthetic test data.
import random
import re
from collections import Counter
from hashlib import sha256

from pyspark.sql import functions as F

from isotherm.llm import queries
from isotherm.llm.pii import redact_personal_data
from isotherm.llm.pii_examples import generate_synthetic_examples
from isotherm.llm.pii_model import calibrate_thresholds, train_span_model
from isotherm.session import materialize, create_small_df
from isotherm.streaming.feeds import read_parquet_stream
from isotherm.streaming.sinks import start
from tests.llm.corpus import collect_multiset, edge_case_rows, read_stored_rows, table
from tests.support import get_physical_plan


def extract_digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_card(value):
    luhn_sum = sum(
        sum(divmod(d * (1 + i % 2), 10))
        for i, d in enumerate(extract_digits(value)[::-1])
    )
    return 13 <= len(extract_digits(value)) <= 19 and luhn_sum % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def find_rule_based_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def redact_texts(spark, texts, model=None):
    redacted_df = redact_personal_data(table(spark, enumerate(texts)), model)
    return [row.text for row in redacted_df.orderBy("doc_id").collect()]


def test_report_matches_reference_rules_without_udfs_or_shuffles(spark, medium_dir):
    report_df = queries.personal_data_spans(spark, medium_dir)
    texts = dict(read_stored_rows(medium_dir))
    assert not re.search(
        "Python|Arrow|Pandas|UDF|Exchange", get_physical_plan(report_df)
    )
    for row in report_df.collect():
        spans = find_rule_based_spans(texts.pop(row.doc_id))
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert list(row[1:5]) == [
            [span[0] for span in spans].count(kind) for kind in REFERENCE_RULES
        ]
        assert (
            row.base_sha256 == sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert row.spans.split(",")[: len(serialized_spans)] == serialized_spans
    assert not texts


def test_linear_time_patterns_match_reference_patterns(spark):
    rng = random.Random(6)
    fragments = [*"@.-_+ 0𝒳\n(", "a@b.c", "1.2.", "255", "256", "007.", "+46 8"]
    fragments += ["4111111111111111"]
    texts = ["".join(rng.choices(fragments, k=25)) for _ in range(600)] + [
        "a@b.c_d@e.f"
    ]
    for row in redact_personal_data(table(spark, enumerate(texts))).collect():
        actual = [span[:3] for span in row.spans if span.certain]
        assert sorted(actual) == sorted(find_rule_based_spans(texts[row.doc_id]))
        redacted_offsets = {
            i for span in row.spans for i in range(span.start, span.end)
        }
        remaining_text = "".join(
            c for i, c in enumerate(texts[row.doc_id]) if i not in redacted_offsets
        )
        assert re.sub(r"\[[A-Z]+\]", "", row.text) == remaining_text


def test_redacts_ambiguous_spans_based_on_format_and_context(spark):
    cases = {
        "Reach me on (415) 555-0132 tonight.": "Reach me on [TELEPHONE] tonight.",
        "Please call 4155550132 now": "Please call [TELEPHONE] now",
        "Their SSN is 078-05-1120.": "Their SSN is [IDENTITY].",
        "They were born on 14/03/1987 in town": "They were born on [BIRTHDATE] in town",
        "Ask robin [at] example [dot] org first": "Ask [MAILBOX] first",
        "Pay DE00 1234 5678 9012 3456 78 today": "Pay [ACCOUNT] today",
        "set password=9f2c41d07be35a6c18 here": "set password=[SECRET] here",
        "card 4111 1111 1111 1112 expired": "card [ACCOUNT] expired",
        "𝒳 call +1 (415) 555-0132 or a@example.com": "𝒳 call [PHONE] or [EMAIL]",
    }
    non_pii_texts = [
        "Your order 4155550132 has left",
        "The bridge opened 14/03/1987 at noon",
        "See commit 9f2c41d07be35a6c189f2c41d07be35a6c18aa01 for it",
        "Licensed under the Apache License, Version 2.0.",
        "In 1990-2005 about 12 500 000 people came",
    ]
    assert redact_texts(spark, [*cases, *non_pii_texts]) == [
        *cases.values(),
        *non_pii_texts,
    ]


def test_precision_and_recall_on_held_out_examples(spark):
    examples_df = generate_synthetic_examples(spark, 1500, seed=1).withColumn(
        "doc_id", F.xxhash64("text")
    )
    examples_df = materialize(examples_df, "examples")
    expected, predicted = (
        {(row.doc_id, *span[:3]) for row in df.collect() for span in row.spans}
        for df in (examples_df, redact_personal_data(examples_df))
    )
    rule_matched_ids = {span[0] for span in predicted if span[1] in REFERENCE_RULES}
    expected, predicted = (
        {s for s in spans if s[0] not in rule_matched_ids}
        for spans in (expected, predicted)
    )
    assert len(expected & predicted) >= 0.95 * max(len(expected), len(predicted)) > 400


def test_higher_min_probability_raises_threshold(spark):
    labels_by_margin = {3.0: [1, 1, 1], 1.0: [1, 1, 0], -1.0: [1, 0, 0]}
    rows = [
        ("secret", margin, float(x))
        for margin, labels in labels_by_margin.items()
        for x in labels
    ]
    rows += [("device", 5.0, 0.0)]
    scored_df = create_small_df(spark, rows, "kind string, margin double, label double")
    assert calibrate_thresholds(scored_df, 0.5) == {"secret": 0.0}
    assert calibrate_thresholds(scored_df, 0.9) == {"secret": 2.0}


def test_handles_long_runs_and_many_spans(spark):
    runs = ["7" * 200_000, "1 " * 20_000, "a" * 200_000 + " @", "x@y" + ".z" * 100_000]
    assert redact_texts(spark, [*runs, "a@b.cd " * 20_000]) == [
        *runs[:3],
        "[EMAIL]",
        "[EMAIL] " * 20_000,
    ]


def test_redacts_streaming_input(spark, tmp_path):
    schema = "doc_id long, text string"
    source = f"{tmp_path}/in"
    sink = f"{tmp_path}/out"
    create_small_df(spark, [(1, "a@b.cd or 415-555-0132")], schema).write.parquet(
        source
    )
    writer = redact_personal_data(
        read_parquet_stream(spark, source, schema)
    ).writeStream
    start(writer.option("path", sink), str(tmp_path), None).awaitTermination()
    assert spark.read.parquet(sink).first().text == "[EMAIL] or [TELEPHONE]"


def test_edge_case_rows_pass_through(spark):
    redacted_df = redact_personal_data(table(spark, edge_case_rows()))
    assert collect_multiset(redacted_df, "doc_id", "text") == Counter(
        (i, text or "") for i, text in edge_case_rows()
    )


def test_handles_empty_input_and_empty_training_set(spark):
    assert redact_personal_data(table(spark, [])).collect() == []
    untrained_model = train_span_model(generate_synthetic_examples(spark, 0))
    assert redact_texts(spark, ["a@b.cd call 415-555-0132"], untrained_model) == [
        "[EMAIL] call 415-555-0132"
    ]
