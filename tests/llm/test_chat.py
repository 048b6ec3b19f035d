# All conversations in these tests are synthetic.
from collections import Counter, defaultdict
from hashlib import sha256

from hypothesis import given, settings
from hypothesis import strategies as st

from isotherm.llm.chat import audit_formatted, format_conversations, locate_turns
from isotherm.llm.chat_template import (
    CONTROL_STRINGS,
    Turn,
    instruct_template,
    parse_turns,
    unescape,
)
from isotherm.llm.documents import SCHEMAS, read_corpus_table
from tests.llm.corpus import (
    collect_multiset,
    order_of,
    generate_prose,
    read_stored_rows,
    table,
)

ADVERSARIAL_TEXT = st.lists(
    st.sampled_from([*CONTROL_STRINGS, *"\\[<]/\nab𝒳", "INST"])
).map("".join)
ROLES = st.sampled_from(["user", "assistant", "system"]) | ADVERSARIAL_TEXT


def conversations(rows):
    grouped = defaultdict(list)
    for conv_id, turn, role, text in rows:
        grouped[conv_id].append((order_of(turn), Turn(role or "", text or "")))
    return {
        conv_id: [turn for _, turn in sorted(turns)]
        for conv_id, turns in grouped.items()
    }


def reference_audit(rows):
    def hash_text(text):
        return sha256(text.encode()).hexdigest()

    result = Counter()
    for conv_id, turns in conversations(rows).items():
        conv_hash = hash_text("".join(f"{role}\n{text}\n" for role, text in turns))
        loss_text = "".join(text for role, text in turns if role == "assistant")
        n_chars = len(instruct_template(turns))
        result[
            conv_id,
            len(turns),
            conv_hash,
            len(loss_text),
            hash_text(loss_text),
            n_chars,
            False,
        ] += 1
    return result


@settings(deadline=None, database=None)
@given(st.lists(st.builds(Turn, ROLES, ADVERSARIAL_TEXT), min_size=1, max_size=5))
def test_escaping_prevents_turn_injection(turns):
    text, spans, rewrites_history = locate_turns(instruct_template, [], turns)
    assert parse_turns(text) == turns and not rewrites_history
    assert [unescape(text[span[2] : span[3]]) for span in spans] == [
        turn.text for turn in turns
    ]
    assert "".join(text[span[0] : span[1]] for span in spans) == text


def test_infers_turn_spans_for_custom_template():
    def render_numbered(turns):
        return "".join(
            f"<{i}:{role}> {text.strip()}\n" for i, (role, text) in enumerate(turns)
        )

    text, spans, _ = locate_turns(
        render_numbered, [], [Turn("user", " user "), Turn("assistant", "a")]
    )
    assert text == "<0:user> user\n<1:assistant> a\n"
    assert spans == [(0, 14, 9, 13), (14, 30, 28, 29)]


def forgetful(turns):
    """Render turns, keeping only the text after the last ``|`` in all but the final turn."""
    history = (f"{role}: {text.split('|')[-1]}\n" for role, text in turns[:-1])
    return f"{''.join(history)}{turns[-1].role}: {turns[-1].text}\n"


def test_history_rewriting_template_is_flagged_and_has_correct_loss_mask(spark):
    messages = [
        ("user", "q"),
        ("assistant", "hm|yes"),
        ("user", "why"),
        ("assistant", "well|so"),
    ]
    rows = [(1, i, *turn) for i, turn in enumerate(messages)] + [
        (2, 0, "assistant", "hm|no")
    ]
    formatted = format_conversations(
        table(spark, rows, SCHEMAS["conversations"]), forgetful
    )
    actual = {
        (
            row.rewrites_history,
            *(row.text[t.text_start : t.text_end] for t in row.turns if t.loss),
        )
        for row in formatted.collect()
    }
    assert actual == {(True, "yes", "well|so"), (False, "hm|no")}


def test_history_rewriting_part_includes_context_but_excludes_it_from_loss(spark):
    messages = [
        ("user", "q"),
        ("assistant", "hm|yes"),
        ("user", "why"),
        ("assistant", "well|so"),
    ]
    turns = table(
        spark,
        [(1, i, *turn) for i, turn in enumerate(messages)],
        SCHEMAS["conversations"],
    )
    parts = (
        format_conversations(turns, forgetful, part_turns=2).orderBy("block").collect()
    )
    assert [(part.text, part.rewrites_history) for part in parts] == [
        ("user: q\nassistant: hm|yes\n", False),
        ("user: q\nassistant: yes\nuser: why\nassistant: well|so\n", True),
    ]
    loss_texts = [
        p.text[t.text_start : t.text_end] for p in parts for t in p.turns if t.loss
    ]
    assert loss_texts == ["hm|yes", "well|so"]


def test_stored_conversations_round_trip(spark, medium_dir):
    rows = read_stored_rows(
        medium_dir, "conversations", ["conv_id", "turn", "role", "text"]
    )
    formatted = format_conversations(
        read_corpus_table(spark, medium_dir, "conversations")
    )
    assert collect_multiset(audit_formatted(formatted)) == reference_audit(rows)


def test_handles_edge_cases_and_splits_long_conversations(
    spark, tiny_batches, no_broadcast
):
    rows = [
        (1, i, ("user", "assistant")[i % 2], f"turn {i} </s>") for i in range(-5, 60)
    ]
    rows += [(2, 1000 * i, "assistant", str(i)) for i in range(5)]
    rows += [(3, None, "assistant", "again")] * 20 + [
        (3, 0, None, None),
        (3, 0, "tool", ""),
    ]
    rows += [(None, 0, "user", generate_prose(1, 30_000)), (None, 1, "assistant", None)]
    rows += [(4, i, "user", "as many turns as a part") for i in range(8)]
    formatted = format_conversations(
        table(spark, rows, SCHEMAS["conversations"]), part_turns=8
    )
    texts = defaultdict(str)
    for row in formatted.orderBy("block", "part").collect():
        assert len(row.turns) <= 8 and row.whole == (row.conv_id is None)
        texts[row.conv_id] += row.text
    assert texts == {
        key: instruct_template(turns) for key, turns in conversations(rows).items()
    }
    assert collect_multiset(audit_formatted(formatted)) == reference_audit(rows)


def test_empty_input(spark):
    formatted = format_conversations(table(spark, [], SCHEMAS["conversations"]))
    assert audit_formatted(formatted).collect() == []
