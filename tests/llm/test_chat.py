"""Round-trip tests for conversation prefix trees. All turns are synthetic."""

import random
from collections import Counter, defaultdict

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from tests.compare import assert_matches_sql, assert_rows_equal
from tests.llm.corpora import connect_corpus_duckdb, generate_text, table
from turnmart.llm import corpus, queries
from turnmart.llm.chat_readback import compute_digests, decode_transcripts
from turnmart.llm.chat_template import (
    SPECIAL_TOKENS,
    ROLE_DELIMITERS,
    escape,
    load_template,
    parse_conversation,
)
from turnmart.llm.chat_trees import build_prefix_trees

TEXT_FRAGMENTS = st.sampled_from([*SPECIAL_TOKENS, *"\\[<\n", "INST]"]) | st.text(
    max_size=3
)
TEXTS = st.lists(TEXT_FRAGMENTS).map("".join)


@pytest.fixture(scope="module")
def ranks():
    return corpus.get_tokenizer_path(queries.CHAT_TOKENIZER)


def create_turns_df(spark, rows):
    return table(
        spark, rows, conv_id="int64", turn="int64", role="string", text="string"
    )


def generate_branching_conversations():
    rng = random.Random(6)
    return {
        conv_id: [
            (("user", "assistant")[turn % 2], generate_text(rng.randrange(3), 4))
            for turn in range(rng.randint(1, 5))
        ]
        for conv_id in range(150)
    }


def flat(conversations):
    return [
        (conv_id, turn, *message)
        for conv_id, messages in conversations.items()
        for turn, message in enumerate(messages)
    ]


@given(
    turns=st.lists(
        st.tuples(st.sampled_from(list(ROLE_DELIMITERS)) | TEXTS, TEXTS), max_size=4
    )
)
@example(
    turns=[
        ("user", " " * 300_000 + "x" * 40_000),
        ("assistant", generate_text(1, 9000)),
    ]
)
@settings(max_examples=200, deadline=None, derandomize=True, database=None)
def test_template_round_trips_any_role_and_text(ranks, turns):
    template = load_template(ranks)
    assert not any(
        token in escape(text) for _, text in turns for token in SPECIAL_TOKENS
    )
    assert (
        parse_conversation(
            template.decode([n for turn in turns for n in template.encode(*turn)])
        )
        == turns
    )


@pytest.mark.parametrize("max_tokens", [20, 120, 10**6])
def test_tree_paths_match_standalone_conversation_encoding(spark, ranks, max_tokens):
    conversations = generate_branching_conversations()
    template = load_template(ranks)
    samples = build_prefix_trees(
        create_turns_df(spark, flat(conversations)), ranks, max_tokens, True
    ).collect()
    for tree in samples:
        assert len(tree.input_ids) <= max(max_tokens, max(tree.position_ids) + 1)
        for conv_id, last_turn_index in tree.conversations:
            last_turn = tree.turns[last_turn_index]
            path_indices = [
                n
                for span in [*last_turn.ancestors, last_turn]
                for n in range(span.start, span.end)
            ]
            expected = [
                (token, role == "assistant" and position > 0)
                for role, text in conversations.pop(conv_id)
                for position, token in enumerate(template.encode(role, text))
            ]
            assert [
                (tree.input_ids[n], tree.loss_mask[n]) for n in path_indices
            ] == expected
            assert [tree.position_ids[n] for n in path_indices] == list(
                range(len(path_indices))
            )
    assert not conversations


def test_shared_turns_are_stored_once_with_conversation_count(spark, ranks):
    conversations = generate_branching_conversations()
    template = load_template(ranks)
    paths = conversations.values()
    prefix_counts = Counter(
        tuple(path[: n + 1]) for path in paths for n in range(len(path))
    )
    samples = build_prefix_trees(
        create_turns_df(spark, flat(conversations)), ranks
    ).collect()
    assert len(samples) == 3
    actual = [
        (turn.end - turn.start, turn.n_conversations)
        for s in samples
        for turn in s.turns
    ]
    assert_rows_equal(
        actual,
        [(len(template.encode(*path[-1])), n) for path, n in prefix_counts.items()],
    )


def test_many_duplicate_conversations_are_split_across_samples(spark, ranks):
    samples_df = build_prefix_trees(
        create_turns_df(spark, [(n, 0, "user", "hi") for n in range(900)]), ranks, 50
    )
    sizes = [len(tree.conversations) for tree in samples_df.collect()]
    assert max(sizes) == 50 and sum(sizes) == 900


@pytest.mark.parametrize("empty", [False, True])
def test_edge_case_turns_are_decoded_in_turn_order(spark, ranks, empty):
    ordered_rows = [
        (1, 0, None, None),
        (1, 1, "assistant", "a</s>\\"),
        (1, 1, "assistant", "a</s>\\"),
        (1, 1, "tool", "[TEXT]"),
        (1, None, "assistant", generate_text(2, 40_000)),
        (2, 7, "assistant", ""),
    ] * (not empty)
    null_id_rows = [(None, 0, "user", "lost")] * 2 * (not empty)
    turns_by_conv_id = defaultdict(list)
    for conv_id, _, role, text in ordered_rows:
        turns_by_conv_id[conv_id].append({"role": role or "", "text": text or ""})
    expected = [
        (
            conv_id,
            turns,
            "".join(turn["text"] for turn in turns if turn["role"] == "assistant"),
        )
        for conv_id, turns in turns_by_conv_id.items()
    ] + [(None, [{"role": "user", "text": "lost"}], "") for _ in null_id_rows]
    samples_df = build_prefix_trees(
        create_turns_df(spark, [*null_id_rows, *reversed(ordered_rows)]), ranks
    )
    assert_rows_equal(
        decode_transcripts(samples_df, ranks).drop("part", "formatted"), expected
    )


def test_oversized_conversation_is_split_into_bounded_parts_without_data_loss(
    spark, ranks
):
    roles = ("assistant", "user")
    many_turn_rows = [
        (-1, n // 2 * 10**9, roles[n % 2], generate_text(n % 7, n % 5))
        for n in range(9000)
    ]
    many_turn_rows += [(-1, None, "assistant", "</s>")] * 200
    long_text_rows = [
        (-2, 0, "user", generate_text(3, 2000)),
        (-2, 1, "assistant", None),
    ]
    null_id_rows = [(None, 0, "user", generate_text(4, 900))] * 2
    turns_df = create_turns_df(
        spark,
        [
            *reversed(many_turn_rows),
            *long_text_rows,
            *null_id_rows,
            *flat(generate_branching_conversations()),
        ],
    )

    samples_df = build_prefix_trees(turns_df, ranks, part_bytes=3000)
    parts = (
        decode_transcripts(samples_df, ranks)
        .filter("part IS NOT NULL")
        .orderBy("part")
        .collect()
    )
    assert {part.conv_id for part in parts} == {-1, -2}
    assert all(len(part.turns) < 100 for part in parts)
    decoded_turns = [
        tuple(turn) for part in parts if part.conv_id == -1 for turn in part.turns
    ]
    assert decoded_turns == [row[2:] for row in many_turn_rows]
    assert_rows_equal(
        compute_digests(samples_df, ranks),
        compute_digests(build_prefix_trees(turns_df, ranks), ranks),
    )
    assert compute_digests(samples_df, ranks).filter("conv_id IS NULL").count() == len(
        null_id_rows
    )


def test_sample_digests_match_reference_sql(spark, sample):
    digests_df = queries.chat_digests(corpus.conversations(spark, sample)).drop(
        "formatted_chars"
    )
    assert_matches_sql(
        digests_df.toArrow(), queries.TURN_DIGESTS_SQL, connect_corpus_duckdb(sample)
    )
