"""The stages keep the right documents, with all their columns. The documents are made up for the test."""

import os
import random

import corpus_pipeline
from tickledger.llm import encoding
from tickledger.llm.tables import stored


def test_stages_keep_one_of_each_group_and_all_columns(spark, tmp_path):
    r = random.Random(8)
    text = lambda: " ".join("".join(r.choices("abcdefgh", k=5)) for _ in range(40)) + "."
    texts = [text() for _ in range(40)]
    rows = [(i, t, len(t), i, "w", "k", i) for i, t in enumerate(texts + texts[:15])] + [(99, None, 0, 0, "w", "k", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars int, row_number long, words string, kept string, clean_text int")
    cleaned = stored(corpus_pipeline.keep_good_lines(spark, docs.repartition(7), ""), "cleaned")
    assert cleaned.columns == docs.columns and sorted(map(tuple, cleaned.collect())) == rows[:-1]
    kept = corpus_pipeline.keep_one_of_each_group(spark, cleaned, "")
    assert kept.columns == docs.columns
    found = [tuple(x) for x in kept.collect()]
    assert sorted(x[1] for x in found) == sorted(texts) and set(found) <= set(rows)


def test_long_texts_are_encoded_in_pieces(monkeypatch):
    monkeypatch.setattr(encoding, "_SEGMENT_BYTES", 50)
    r = random.Random(6)
    texts = ["".join(r.choices(["a", "é", " ", "  ", "\n", ".", ",", "word", "Ünder", "12", "　", "x" * 70, "«"], k=200)) for _ in range(60)] + ["", "y" * 500]
    for name in ("byte_bpe_50k.json", "word_bpe_49k.json"):
        encoder = encoding.Encoder(os.path.join(encoding.default_tokenizers(), name))
        ids, counts = encoder.encode(texts)
        expected = [encoder._tokenizer.encode(t, add_special_tokens=False).ids for t in texts]
        assert counts.tolist() == list(map(len, expected)) and ids.tolist() == sum(expected, [])
