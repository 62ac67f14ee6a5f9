"""Tests for tokenization and sequence packing. The prompts and answers are synthetic."""

import random
from collections import defaultdict
from pathlib import Path
from zlib import crc32

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from paywarden.llm import plans
from paywarden.llm.packing import (
    Piece,
    SequenceLimits,
    assemble_sequences,
    fill_sequences,
    build_instruction_examples,
    pack_examples,
)
from paywarden.llm.tokens import ID_TYPE, CachingTokenizer, resolve_tokenizer_path
from tests.llm.corpora import documents, create_df, sort_rows, generate_prose, read_rows
from tests.support import collect_records, collect_sorted_tuples

FRAGMENTS = [
    *"aZ1 .,!'\n\t\r\x00\x1c\x85\xa0\u2003\u3000éà😀",
    "'s",
    "'ll",
    "  ",
    " the",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def path():
    return resolve_tokenizer_path(plans.TOKENIZER_FILENAME)


@pytest.fixture(scope="module")
def ids_of(path):
    tokenizer = Tokenizer.from_file(path)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def group_pieces(pieces, group_key, offset_key):
    groups = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece[offset_key]):
        assert piece[offset_key] == sum(
            previous["length"] for previous in groups[piece[group_key]]
        )
        groups[piece[group_key]].append(piece)
    return groups


@pytest.mark.parametrize("name", [plans.TOKENIZER_FILENAME, "word_bpe_49k.json"])
def test_caching_preserves_token_ids(name):
    base_tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    caching_tokenizer = CachingTokenizer(
        Path(resolve_tokenizer_path(name)).read_text(encoding="utf-8")
    )

    @settings(max_examples=300, deadline=None, database=None)
    @given(
        st.lists(
            st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join),
            min_size=1,
            max_size=4,
        )
    )
    def assert_token_ids_match(texts):
        actual = [
            ids.tolist()
            for ids in caching_tokenizer.encode([text.encode() for text in texts])
        ]
        assert actual == [
            base_tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]

    assert_token_ids_match()


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(st.integers(0, 30), st.integers(1, 30)), min_size=1, max_size=25
    ),
    st.builds(
        SequenceLimits,
        st.integers(1, 40),
        st.integers(1, 5),
        st.integers(1, 40),
        st.none() | st.integers(0, 5),
    ),
)
def test_packs_each_token_exactly_once_within_limits(sizes, limits):
    examples = [
        Piece(i, 0, prompt_len + answer_len, prompt_len)
        for i, (prompt_len, answer_len) in enumerate(sizes)
    ]
    sequences = list(fill_sequences(examples, limits))
    packed = [
        (piece.example, pos)
        for pieces in sequences
        for piece in pieces
        for pos in range(piece.start, piece.end)
    ]
    assert sorted(packed) == [
        (example.example, pos) for example in examples for pos in range(example.end)
    ]
    usage = np.array(
        [np.sum([piece.demand for piece in pieces], axis=0) for pieces in sequences]
    )
    assert (usage <= [limits.tokens, limits.segments, limits.loss_tokens]).all()


def test_packs_long_prompts_with_long_answers():
    examples = [Piece(i, 0, 50, 45 if i < 10 else 5) for i in range(20)]
    assert (
        len(list(fill_sequences(examples, SequenceLimits(tokens=100, loss_tokens=50))))
        == 10
    )


def test_packing_round_trip_preserves_instruction_data(spark, path, ids_of):
    rng = random.Random(1)
    limits = SequenceLimits(tokens=100, segments=3, loss_tokens=60)
    rows = [
        (
            i,
            generate_prose(rng, rng.randint(0, 9)),
            generate_prose(rng, rng.randint(0, 9)),
        )
        for i in range(80)
    ]
    rows += [(None, None, None), (100, "Say it all.", generate_prose(rng, 10_000))]
    pieces_df = pack_examples(
        create_df(spark, rows, "doc_id bigint, question string, text string"),
        path,
        limits,
        "question",
    )
    sequences = {
        row["sequence_id"]: row
        for row in collect_records(
            assemble_sequences(pieces_df, limits.tokens, pad_id=7)
        )
    }
    pieces_by_doc = group_pieces(collect_records(pieces_df), "doc_id", "start")
    for doc_id, question, answer in rows:
        doc_pieces, expected = pieces_by_doc[doc_id], [
            *ids_of(question),
            *ids_of(answer),
            0,
        ]
        token_slices = [
            np.frombuffer(sequences[p["sequence_id"]]["ids"], ID_TYPE)[p["offset"] :][
                : p["length"]
            ]
            for p in doc_pieces
        ]
        assert np.concatenate(token_slices).tolist() == expected
        assert (
            sum(piece["loss_tokens"] for piece in doc_pieces) == len(ids_of(answer)) + 1
        )
        assert len(doc_pieces) == 1 or len(expected) > limits.tokens
    for sequence in sequences.values():
        padding = (
            0
            if sequence["tokens"].bit_count() == 1
            else limits.tokens - sequence["tokens"]
        )
        assert (
            np.frombuffer(sequence["ids"], ID_TYPE)[sequence["tokens"] :].tolist()
            == [7] * padding
        )


def test_packing_preserves_duplicates_and_handles_empty_input(spark, path):
    pieces_df = pack_examples(documents(spark, [(1, "a"), (1, "a"), (2, None)]), path)
    assert collect_sorted_tuples(pieces_df, "doc_id", "length") == [
        (1, 2),
        (1, 2),
        (2, 1),
    ]
    assert pack_examples(documents(spark, []), path).isEmpty()


def test_plan_packs_all_documents_with_minimal_padding(spark, sample_dir, ids_of):
    pieces = collect_records(plans.packed_pieces(spark, sample_dir))
    pieces_by_doc = group_pieces(pieces, "doc_id", "start")
    for doc_id, text in read_rows(sample_dir, "documents", "doc_id", "text"):
        token_ids = np.array([*ids_of(text), 0], ID_TYPE)
        assert sum(piece["length"] for piece in pieces_by_doc[doc_id]) == len(token_ids)
        for piece in pieces_by_doc[doc_id]:
            token_slice = token_ids[piece["start"] :][: piece["length"]]
            assert (piece["doc_tokens"], piece["ids_crc32"]) == (
                len(token_ids),
                crc32(token_slice),
            )
    lengths = [
        sum(piece["length"] for piece in seq)
        for seq in group_pieces(pieces, "sequence_id", "offset").values()
    ]
    assert max(lengths) == 1024 and np.mean(lengths) > 0.99 * 1024


def test_uses_previous_turn_as_prompt(spark):
    schema = "conv_id bigint, turn bigint, role string, text string, prompt string"
    turns = [
        (1, 0, "user", "b"),
        (1, 0, None, "a"),
        (1, 1, "assistant", "c"),
        (1, 1, "assistant", "c"),
    ]
    turns += [
        (1, 2, "assistant", None),
        (2, 1, "assistant", ""),
        (2, 2**63 - 1, "user", "d"),
    ]
    turns += [
        (None, 0, "user", "e"),
        (None, 1, "assistant", "f"),
        (3, None, "assistant", "g"),
    ]
    examples_df = build_instruction_examples(
        create_df(spark, [(*turn, "clashing") for turn in turns], schema)
    )
    null_prompt_rows = [
        (1, 2, None, None),
        (2, 1, "", None),
        (None, 1, "f", None),
        (3, None, "g", None),
    ]
    assert collect_sorted_tuples(examples_df) == sort_rows(
        [(1, 1, "c", "a"), (1, 1, "c", "a"), *null_prompt_rows]
    )
    assert build_instruction_examples(create_df(spark, [], schema)).isEmpty()


def test_instruction_plan_packs_all_answers_within_limits(spark, sample_dir, ids_of):
    pieces_df = plans.packed_instructions(spark, sample_dir)
    limits = plans.INSTRUCTION_LIMITS
    turns = read_rows(sample_dir, "conversations", "conv_id", "turn", "role", "text")
    answers = [
        (conv_id, turn, len(ids_of(text)) + 1)
        for conv_id, turn, role, text in turns
        if role == "assistant"
    ]
    assert collect_sorted_tuples(
        pieces_df.groupBy("conv_id", "turn").sum("loss_tokens")
    ) == sorted(answers)
    sequences = group_pieces(
        collect_records(pieces_df), "sequence_id", "offset"
    ).values()
    usage = np.array(
        [
            np.sum([(p["length"], 1, p["loss_tokens"]) for p in seq], axis=0)
            for seq in sequences
        ]
    )
    utilization = usage / [limits.tokens, limits.segments, limits.loss_tokens]
    assert (
        (utilization <= 1).all()
        and (utilization.max(axis=0) > 0.95).all()
        and utilization.max(axis=1).mean() > 0.85
    )
