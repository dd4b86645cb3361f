"""Operators on single texts: encoding, personal data, quality, toxicity and chats."""

from __future__ import annotations

import hashlib
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from runup.llm import bpe, chat_windows, personal_data, text_quality, toxicity
from runup.llm.labels import held_out

ODD = [None, "", " ", "a", "Σίσυφος ΑΣ İ", "x" * 5000, "tab\x1cend <|endoftext|> we'll 12½", "same", "same"]


def documents(spark, texts):
    # A column named like a result shows that other columns don't matter.
    rows = [(i, t, "extra") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, score string")


def test_encoding_equals_the_library(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    pick = random.Random(1)
    texts = ODD + ["".join(pick.choices("abcdeinthou ßéÉ.,!'123\n中😀", k=40)) for _ in range(300)]
    docs = documents(spark, texts)
    encoded = bpe.encode_documents(docs)
    decode = bpe.decoder(spark, bpe.read_vocabulary())
    got = {r.doc_id: r for r in encoded.withColumn("text", decode(F.col("ids"))).collect()}
    for i, text in enumerate(texts):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert (got[i].ids, got[i].n_tokens) == (ids, len(ids))
        assert got[i].text == library.decode(ids, skip_special_tokens=False)
    assert bpe.encode_documents(docs.limit(0)).count() == 0


def plain_spans(text):
    """The patterns, applied one after the other as written."""
    found = [(m.start(), 0, m.end()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    for m in re.finditer(r"[0-9]+(\.[0-9]+){3}", text):
        if all(int(p) <= 255 for p in m[0].split(".")):
            found.append((m.start(), 1, m.end()))
    for m in re.finditer(r"[0-9]([ -]?[0-9])+", text):
        digits = [int(c) for c in m[0] if c.isdigit()][::-1]
        luhn = sum(digits[::2]) + sum(d * 2 - 9 * (d > 4) for d in digits[1::2])
        if 12 <= len(digits) <= 19 and luhn % 10 == 0:
            found.append((m.start(), 2, m.end()))
    for m in re.finditer(r"\+[0-9][ ().0-9-]+[0-9]", text):
        if 9 <= sum(c.isdigit() for c in m[0]) <= 15:
            found.append((m.start(), 3, m.end()))
    return sorted(found)


def test_exact_spans_equal_the_plain_patterns():
    pick = random.Random(2)
    for _ in range(20_000):
        text = "".join(pick.choices("0123456789..@@--++  ()aé%_", k=pick.randint(0, 30)))
        assert personal_data.exact_spans(text) == plain_spans(text)


def test_repeated_numbers_share_their_label(spark):
    # Made-up contact data.
    known = [f"Mail p{i}.q@mail.example or +1 (202) 555-01{i:02d} from 10.0.0.{i}, item {i}" for i in range(90)]
    find = personal_data.span_finder(spark, personal_data.fit_field(documents(spark, known)))
    text = "Call +1 (202) 555-0199 today. Later call 555-0199, row 4."
    docs = documents(spark, [text, None, ""]).withColumn("spans", find(F.col("text")))
    rows = docs.select("spans", personal_data.redacted(F.col("text"), F.col("spans"))).collect()
    assert rows[0][1] == "Call [PHONE] today. Later call [PHONE], row 4."
    assert [s.exact for s in rows[0].spans] == [True, False]
    assert [(r[0], r[1]) for r in rows[1:]] == [([], None), ([], "")]


def test_field_reads_texts_without_exact_matches():
    """A token's own signals are enough, with nothing exact or repeated in its text."""
    # Made-up weights: whatever has an @ is an address.
    weights = np.zeros((personal_data.SIGNALS + 10, 5))
    weights[1, 1] = 9.0
    spans = personal_data.all_spans("write to ann@home or call 12", weights)
    assert [(s["kind"], s["start"], s["end"], s["exact"]) for s in spans] == [("email", 9, 17, False)]
    assert personal_data.all_spans("", weights) == personal_data.all_spans("no data", weights) == []


def test_digests_of_exact_spans(spark, data_root):
    """Counts, digest and list of every document, from the plain patterns."""
    tables = f"{data_root}/sf0.01"
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{tables}/documents.parquet").collect()}
    rows = personal_data.personal_data_spans(spark, tables).collect()
    assert len(rows) == len(texts)
    for r in rows:
        spans = plain_spans(texts[r.doc_id])
        listed = [f"{personal_data.KINDS[k]}:{a}:{b}" for a, k, b in spans]
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == [sum(k == i for _, k, _ in spans) for i in range(4)]
        assert r.base_sha256 == hashlib.sha256(",".join(listed).encode()).hexdigest()
        assert set(listed) <= set(r.spans.split(",")) | {""}


def test_training_uses_every_token(spark):
    """Repeating all texts changes no share of any kind of token, so the weights stay the same."""
    # Made-up addresses and numbers.
    known = [
        f"mail ann{i}@example.org from 10.0.0.{i} or +1 202 555 01{i:02} " + f"{i} {i}.5 x{i} 2024-{i} " * 15
        for i in range(20)
    ]
    once, often = (personal_data.fit_field(documents(spark, known * n)) for n in (1, 50))
    assert np.allclose(once, often, atol=1e-6)


@pytest.mark.parametrize(
    "job,label,least",
    [(text_quality.quality_scores, "quality", 0.95), (toxicity.toxicity_scores, "toxic", 0.95)],
)
def test_held_out_accuracy(spark, data_root, job, label, least):
    tables = f"{data_root}/sf0.1"
    labels = spark.read.parquet(f"{tables}/labels.parquet").select("doc_id", label).dropna()
    scored = job(spark, tables).where("held_out").join(labels, "doc_id").toPandas()
    ranks, good = scored.score.rank().to_numpy(), scored[label].to_numpy() == 1
    area = (ranks[good].sum() - good.sum() * (good.sum() + 1) / 2) / (good.sum() * (~good).sum())
    assert area > least
    assert (scored.predicted == scored[label]).mean() > least


def test_scores_without_labels(spark):
    docs = documents(spark, ODD)
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    scored = text_quality.score_quality(docs, text_quality.fit_quality(docs, labels)).collect()
    assert len(scored) == len(ODD) and all(0 <= r.score <= 1 for r in scored)
    assert not toxicity.fit_toxicity(docs, labels)[1:].any()
    model = text_quality.fit_quality(docs.limit(0), labels)
    named = docs.select("*", F.lit(7).alias("_sizes"), F.lit(8).alias("plain"))
    kept = text_quality.score_quality(named, model).select("_sizes", "plain").distinct().collect()
    assert [tuple(r) for r in kept] == [(7, 8)]
    assert text_quality.score_quality(named.limit(0), model).count() == 0
    assert docs.where(held_out(F.lit(None).cast("long"))).count() == 0


def test_chats_read_back(spark):
    # Made-up turns; some hold the format's own marks.
    marks = ["<turn>", "</turn>", "<\\turn:text>", "\\", "<", "word ", "é\n"]
    pick = random.Random(3)
    turns = [
        (c, t, "system" if t == 0 and c % 2 else pick.choice(["user", "assistant"]), "".join(pick.choices(marks, k=pick.randint(0, 60))))
        for c in range(12)
        for t in range(pick.randint(1, 60))
    ]
    turns += [(50, 0, "assistant", None), (50, 1, None, "x")]
    frame = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    windows = chat_windows.chat_windows(frame, budget=400, history=80)
    read = chat_windows.read_turns(F.expr("substring(text, cast(new_from + 1 as int))"))
    got, learnt = {}, {}
    for r in windows.withColumn("turns", read).orderBy("conv_id", "window").collect():
        got.setdefault(r.conv_id, []).extend(map(tuple, r.turns))
        learnt.setdefault(r.conv_id, []).extend(r.text[s.start : s.start + s.length] for s in r.loss)
        assert r.n_tokens <= 400
    for c in got:
        own = [(role or "", text or "") for conv, _, role, text in turns if conv == c]
        assert got[c] == own
        written = [re.sub(r"<(\\*)(/?turn)", r"<\\\1\2", t) for role, t in own if role == "assistant"]
        assert learnt[c] == written
    assert windows.groupBy("conv_id").count().agg(F.max("count")).first()[0] > 3
