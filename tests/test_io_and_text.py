"""Text stages, encodings and file sources on rows and files made up for the tests."""

from __future__ import annotations

import json
import os
import tempfile

import numpy as np

from mercata.operators import encode
from mercata.operators import text as tx
from mercata.sources import files


def test_text_stages(spark):
    df = spark.createDataFrame([(1, "The Quick  brown fox, a fox!"), (2, None)], "id int, t string")
    toks = {r.id: r.tokens for r in tx.tokenize(df, "t").collect()}
    assert toks[1] == ["the", "quick", "brown", "fox,", "a", "fox!"] and toks[2] == []
    words = tx.regex_tokenize(df, "t")
    assert {r.id: r.tokens for r in words.collect()}[1] == ["the", "quick", "brown", "fox", "fox"]
    kept = {r.id: r.filtered for r in tx.remove_stopwords(words, "tokens").collect()}
    assert kept[1] == ["quick", "brown", "fox", "fox"]
    counted, model = tx.count_vectorize(words, words, "tokens", binary=True)
    row = {r.id: r.counts for r in counted.collect()}[1]
    assert set(model.vocabulary) == {"the", "quick", "brown", "fox"} and sorted(row.values) == [1.0] * 4


def test_encodings(spark):
    train = spark.createDataFrame([(1, "red", 2.0), (2, "blue", None)], "id int, c string, x double")
    df = spark.createDataFrame([(3, "red", 1.5), (4, "green", 3.0)], "id int, c string, x double")
    got = sorted((r.id, r.feature, r.value) for r in encode.dict_vectorize(train, df, "id", ["c", "x"]).collect())
    assert got == [(3, "c=red", 1.0), (3, "x", 1.5), (4, "x", 3.0)]
    idx = spark.createDataFrame([("a", "z"), ("a", "y"), ("b", "x"), ("a", "y")], "field string, feature string")
    fields = {(r.field, r.feature): (r.global_index, r.field_offset, r.local_index)
              for r in encode.split_fields(idx).collect()}
    assert fields == {("a", "y"): (0, 0, 0), ("a", "z"): (1, 0, 1), ("b", "x"): (2, 2, 0)}
    seq = spark.createDataFrame([(1, t, float(t)) for t in range(6)], "k int, t int, v double")
    frames = {r.t: r.window for r in encode.context_frames(seq, "k", "t", "v", context=1, stride=2).collect()}
    z = (np.arange(6) - 2.5) / np.arange(6).std()
    assert set(frames) == {0, 2, 4}
    np.testing.assert_allclose(frames[0], [0.0, z[0], z[1]])
    np.testing.assert_allclose(frames[4], [z[3], z[4], z[5]])


def test_delimited_and_matrix_round_trips(spark):
    folder = tempfile.mkdtemp(prefix="io-")
    df = spark.createDataFrame([(1, 0.5, "a"), (2, None, "b")], "id int, x double, s string")
    files.write_delimited(df, f"{folder}/csv", ["id", "x", "s"], sep=";", decimals=3)
    back = files.read_delimited(spark, f"{folder}/csv", df.schema, sep=";", defaults={"x": -1.0})
    assert sorted((r.id, r.x, r.s) for r in back.collect()) == [(1, 0.5, "a"), (2, -1.0, "b")]
    files.save_matrix(df, f"{folder}/m", "id", "s", "x")
    assert files.load_matrix(spark, f"{folder}/m").count() == 2


def test_media_and_annotation_manifests(spark):
    folder = tempfile.mkdtemp(prefix="media-")
    for sub, name, size in (("cats", "a.wav", 300_000), ("cats", "b.wav", 10), ("dogs", "c.wav", 250_000)):
        os.makedirs(os.path.join(folder, sub), exist_ok=True)
        with open(os.path.join(folder, sub, name), "wb") as fh:
            fh.write(b"\0" * size)
    by_folder = {r.stem: r.label for r in files.media_manifest(spark, folder, "*.wav").collect()}
    assert by_folder == {"a": "cats", "c": "dogs"}
    labels = spark.createDataFrame([("a", "meow")], "stem string, label string")
    assert [r.label for r in files.media_manifest(spark, folder, "*.wav", labels=labels).collect()] == ["meow"]
    manifest = os.path.join(folder, "manifest.json")
    with open(manifest, "w") as fh:
        json.dump({"images": [{"id": 1, "file_name": "a.jpg"}, {"id": 2, "file_name": "b.jpg"}],
                   "annotations": [{"image_id": 1, "label_id": 3}]}, fh)
    rows = {r.image_id: r.label for r in files.annotation_manifest(spark, manifest).collect()}
    assert rows == {1: 2, 2: -1}
    present = spark.createDataFrame([("b.jpg",)], "file_name string")
    assert [r.image_id for r in files.annotation_manifest(spark, manifest, present).collect()] == [2]
