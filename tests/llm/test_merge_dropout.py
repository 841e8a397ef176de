import os
import random

import numpy as np
import pytest
import sentencepiece
from pyspark.sql.functions import lit, xxhash64

from platewise.llm import queries
from platewise.llm.arrays import GOLDEN_GAMMA, MIX_MULTIPLIER_1, mix64
from platewise.llm.merge_dropout import MODEL_FILE, PieceModel
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    random_words,
    with_clashing_columns,
)

RNG = random.Random(2)
TEXTS = [
    "The quick brown fox jumps over the lazy dog, internationally and unquestionably.",
    "  indented   with    runs" + " " * 90 + "of spaces ",
    "<s> is text here </s> <0x41>\n\ttabbed\r\n",
    "Straße, naïve café; Привет, мир! 東京は晴れ。 𝔘𝔫𝔦 \U0010ffff",
    "a" * 201 + " " + "=" * 130 + " " + "thethethe" * 30,
    " ".join(random_words(RNG, 300, "etaoinshr")),
    "".join(random_words(RNG, 60, "etaoinsr")),
]


@pytest.fixture(scope="module")
def model():
    return PieceModel.load()


@pytest.fixture(scope="module")
def processor():
    model_file = os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)
    return sentencepiece.SentencePieceProcessor(model_file)


def encode_to_ids(docs, model, **options):
    return [row.ids for row in model.encode(docs, **options).collect()]


def reference_encode(model, processor, text, key, dropout):
    """Encode with naive BPE-dropout, rescanning the whole text for the best merge at each step."""
    pieces = dict(enumerate("▁" + text.replace(" ", "▁")))
    skipped = set()
    while True:
        candidates = [
            (
                -processor.get_score(processor[left + pieces[pos + len(left)]]),
                pos,
                left,
                right,
            )
            for pos, left in pieces.items()
            if (right := pieces.get(pos + len(left)))
            and processor[left + right] > processor["<0xFF>"]
            and (pos, left, right) not in skipped
        ]
        if not candidates:
            return [processor[piece] for piece in pieces.values()]
        _, pos, left, right = min(candidates)
        pair_id = model.pair_number(processor[left], processor[right])
        hash_input = np.array(
            [((key + pos) * GOLDEN_GAMMA + pair_id * MIX_MULTIPLIER_1) % 2**64],
            np.uint64,
        )
        if mix64(hash_input)[0] >> 32 < round(dropout * 2**32):
            skipped.add((pos, left, right))
        else:
            pieces[pos] += pieces.pop(pos + len(left))


def test_matches_sentencepiece_without_dropout(spark, sample_dir, model, processor):
    sample = [row.text for row in queries.read_documents(spark, sample_dir).head(150)]
    texts = TEXTS + sample
    assert encode_to_ids(
        make_documents(spark, texts), model, dropout=0
    ) == processor.encode(texts)


def test_matches_reference_with_dropout(spark, model, processor):
    texts = [TEXTS[0], TEXTS[1], TEXTS[4][100:], TEXTS[6]]
    docs = make_documents(spark, texts)
    keys = [
        row[0] for row in docs.select(xxhash64(lit(7).cast("long"), "doc_id")).collect()
    ]
    expected = [
        reference_encode(model, processor, text, key, 0.3)
        for text, key in zip(texts, keys)
    ]
    assert encode_to_ids(docs, model, dropout=0.3, seed=7) == expected


@pytest.mark.parametrize("dropout", [0, 0.1, 0.6, 1])
def test_encode_decode_round_trip(tight_spark, model, dropout):
    long_text = " ".join(random_words(random.Random(0), 90_000))
    rows = [
        *enumerate(EDGE_CASE_TEXTS + TEXTS + [long_text]),
        (None, "no id"),
        (3, "one"),
    ]
    docs = with_clashing_columns(make_documents(tight_spark, rows))
    encoded = model.encode(docs, dropout, verify=True).filter("lossless")
    assert model.decode(encoded).collect() == rows


def test_ids_depend_on_seed_and_key_but_not_partitioning(spark, tight_spark, model):
    rows = [(key, TEXTS[5]) for key in (1, 2, 1, None, None)]
    ids = encode_to_ids(make_documents(spark, rows).coalesce(1), model)
    assert ids[0] == ids[2] != ids[1] and ids[3] == ids[4]
    assert ids == encode_to_ids(make_documents(tight_spark, rows), model)
    assert ids[0] != encode_to_ids(make_documents(spark, rows), model, seed=1)[0]


def test_token_count_increases_with_dropout_up_to_character_level(spark, model):
    docs = make_documents(spark, [TEXTS[5]])
    lengths = [
        len(encode_to_ids(docs, model, dropout=rate)[0]) for rate in (0, 0.1, 0.5, 1)
    ]
    assert lengths == sorted(set(lengths)) and lengths[-1] == len(TEXTS[5]) + 1


def test_null_and_empty_input(spark, model):
    assert encode_to_ids(make_documents(spark, [None, ""]), model) == [None, []]
    assert encode_to_ids(make_documents(spark, []), model) == []


def test_decode_skips_or_replaces_invalid_ids(spark, model, processor):
    ids = [1, processor["▁a"], None, -4, 10**6, processor["<0xFF>"], 2]
    df = spark.createDataFrame([(1, ids)], "doc_id long, ids array<int>")
    assert model.decode(df).first().text == "a�"


def test_query_encodes_once_and_is_lossless(spark, sample_dir):
    result = queries.dropout_encoding(spark, sample_dir)
    assert (
        result._jdf.queryExecution().optimizedPlan().toString().count("MapInArrow") == 1
    )
    assert result.groupBy("lossless").count().collect() == [(True, 1000)]
