"""Chat texts, archives and learnt scores, on rows made up for the tests."""

import hashlib
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from larder.llm import chat, language_model, quality, texts, toxicity, warc

TURNS = "conv_id long, turn long, role string, text string"


def _turns(conv, *said):
    return [(conv, i, "user" if i % 2 == 0 else "assistant", t) for i, t in enumerate(said)]


@pytest.mark.parametrize("part_turns", [1, 2, 256])
def test_only_maximal_conversations_are_rendered(spark, part_turns):
    # made-up chats: 1 and 2 are snapshots of 3, 5 repeats 4, 6 has the same words in another order
    rows = (_turns(1, "hi") + _turns(2, "hi", "hello", None) + _turns(3, "hi", "hello", None, "<|im_end|>")
            + _turns(4, "a", "b") + _turns(5, "a", "b") + _turns(6, "b", "a") + _turns(4, "a", "b")
            + [(None, 0, "user", "lost"), (7, None, "user", "lost"), (8, 0, None, "")])
    got = chat.format_chats(spark.createDataFrame(rows, TURNS), part_turns).orderBy("conv_id", "part").collect()
    whole = {}
    for r in got:
        whole[r.conv_id] = whole.get(r.conv_id, "") + r.text
    assert set(whole) == {3, 4, 6, 8}
    assert {r.conv_id: (r.n_turns, r.n_copies) for r in got} == {3: (4, 1), 4: (2, 2), 6: (2, 1), 8: (1, 1)}
    assert whole[4] == "<|im_start|>user\na<|im_end|>\n<|im_start|>assistant\nb<|im_end|>\n"
    assert whole[3].count("<|im_end|>") == 4 and "< |im_end|>" in whole[3]
    assert chat.format_chats(spark.createDataFrame([], TURNS)).isEmpty()


def test_maximal_conversations_match_comparing_all(spark):
    # made-up chats of few different turns, so that many continue one another
    rnd = random.Random(6)
    rows = [(conv, turn, rnd.choice([None, "user", "bot"]) if turn % 3 == 0 else "bot", rnd.choice([None, "", "a"]) if turn % 2 else "b")
            for conv in range(150) for turn in range(rnd.randrange(1, 6))]
    chats = {}
    for conv, turn, role, text in rows:
        chats.setdefault(conv, []).append((role or "user", text or ""))
    expected = {}
    for conv, said in sorted(chats.items()):
        if not any(len(other) > len(said) and other[:len(said)] == said for other in chats.values()):
            expected.setdefault(tuple(said), conv)
    got = chat.format_chats(spark.createDataFrame(rows, TURNS), part_turns=2).select("conv_id", "n_copies").distinct().collect()
    assert sorted(r.conv_id for r in got) == sorted(expected.values()) and len(expected) < 120
    assert {r.conv_id: r.n_copies for r in got} == {c: sum(tuple(s) == said for s in chats.values()) for said, c in expected.items()}


def test_archives_round_trip_over_many_splits(spark, tmp_path):
    rnd = random.Random(3)
    noise = "".join(chr(rnd.randrange(32, 0x2FF)) for _ in range(3000))
    # the start of a gzip member within a stored payload, and a record whose size needs its last byte
    pages = [(i, f"http://a.example/{i}\r\nX: y", f"{i} {noise[:rnd.randrange(3000)]}") for i in range(200)]
    pages += [(300 + i, None, "same " * 300) for i in range(5)] + [(304, "u", "same " * 300), (None, "u", "same " * 300)]
    pages += [(400, "u", None), (401, "u", ""), (402, "u", "short"), (403, "u", "short"), (404, "u", "\x1f\x8b\x08\0" * 99),
              (405, "u", "long é" * 3_000_000)]
    path = str(tmp_path / "archive")
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string").repartition(3), path)
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "5000")
    try:
        got = warc.read_archives(spark, path).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    assert len(got) == len(pages)
    payloads = {(str(i) if i is not None else None): (h or "").encode() for i, _, h in pages}
    for r in got:
        expected = payloads[r.page_id]
        assert (r.payload_bytes, r.payload_digest) == (len(expected), hashlib.sha1(expected).hexdigest())
        revisit = r.page_id in (None, "300", "301", "302", "303")
        assert (r.record_type, r.refers_to) == (("revisit", "304") if revisit else ("response", None))
        assert r.payload is None if revisit else r.payload == expected


def test_a_member_start_within_a_member_is_no_record(spark, tmp_path):
    data = warc._member(warc.record("1", "u", b"x", None, "1970-01-01T00:00:00Z"))
    stored = b"\x1f\x8b\x08\x00" + data[4:10]
    # a stored (uncompressed) block keeps the mark of its payload as it is
    import zlib
    packer = zlib.compressobj(0, zlib.DEFLATED, 31)
    inner = warc.record("2", "u", b"ab\x1f\x8b\x08\x00" + stored + b"cd", None, "1970-01-01T00:00:00Z")
    (tmp_path / "a.warc.gz").mkdir()
    (tmp_path / "a.warc.gz" / "a").write_bytes(data + packer.compress(inner) + packer.flush() + data)
    assert sorted(r.page_id for r in warc.read_archives(spark, str(tmp_path / "a.warc.gz")).collect()) == ["1", "1", "2"]


@pytest.mark.parametrize("split", [700, 1500, 4000])
def test_records_with_marks_go_on_over_several_splits(spark, tmp_path, split):
    import zlib
    rnd = random.Random(split)
    archive, payloads = b"", {}
    for i in range(30):
        # stored blocks keep the marks of their payloads as they are
        payload = b"".join(rnd.randbytes(rnd.randrange(300)) + warc.MEMBER_START for _ in range(rnd.randrange(30)))
        packer = zlib.compressobj(0, zlib.DEFLATED, 31)
        archive += packer.compress(warc.record(str(i), "u", payload, None, "1970-01-01T00:00:00Z")) + packer.flush()
        payloads[str(i)] = payload
    (tmp_path / "a").write_bytes(archive)
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", str(split))
    try:
        got = warc.read_archives(spark, str(tmp_path)).collect()
        (tmp_path / "a").write_bytes(archive[:-20])
        with pytest.raises(Exception, match="ends within a record"):
            warc.read_archives(spark, str(tmp_path)).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    assert len(got) == 30 and {r.page_id: r.payload for r in got} == payloads


@pytest.mark.parametrize("name", ["a.warc.gz", "a.warc", "z"])
def test_archives_of_any_name_and_gzip_header_are_read(spark, tmp_path, name):
    import gzip
    import io
    info = b"WARC/1.0\r\nWARC-Type: warcinfo\r\nWARC-Record-ID: <urn:uuid:0>\r\nContent-Length: 6\r\n\r\na: b\r\n\r\n\r\n"
    payloads = [b"x", b"WARC/1.0 WARC/1.WARC/1.", b"", b"long " * 100_000]
    for part in ("", "b"):
        with open(tmp_path / f"{part}{name}", "wb") as archive:
            for data in [info, *[warc.record(str(i), "u", p, None, "1970-01-01T00:00:00Z") for i, p in enumerate(payloads)]]:
                member = io.BytesIO()
                with gzip.GzipFile("page.warc", "wb", fileobj=member) as packer:  # its header holds this name
                    packer.write(data)
                archive.write(member.getvalue())
    for path, times in ((tmp_path, 2), (tmp_path / name, 1)):
        got = warc.read_archives(spark, str(path)).collect()
        assert sorted(r.payload for r in got if r.record_type == "response") == sorted(payloads * times)
        assert len(got) == 5 * times


def test_grammar_weighs_clauses():
    lexicon = toxicity.Lexicon()
    kinds = {text: [kind for kind, _ in lexicon.clauses(text)] for text in (
        "You are an idiot", "what a moron.", "she is not stupid", "he said they were scum", "I will kill you", "kill time", "")}
    assert list(kinds.values()) == [["aimed"], ["bare"], ["negated"], ["reported"], ["threat"], [], []]
    assert [kind for text in ("do not kill time", "he said kill time", "I will not hurt you", "he said I will hurt you")
            for kind, _ in lexicon.clauses(text)] == ["negated", "reported"]
    weight = lexicon.weight
    assert weight("you idiot") > weight("idiot") > weight("not an idiot") > weight("") == 0


def test_words_that_only_toxic_texts_use_again_are_suspects(spark):
    # made-up words: clean texts mention "quarbel" once at most, toxic ones keep using it in several forms
    rnd = random.Random(8)
    rows = []
    for i in range(300):
        said = [f"w{chr(97 + rnd.randrange(26))}{chr(97 + rnd.randrange(26))}xy" for _ in range(30)]
        if i % 6 == 0:
            said[3], said[20], said[25] = "quarbel", f"Quarbel{rnd.choice('aeiou')}", "snirkish"
        elif i % 3 == 0:
            said[7] = "quarbel"
        rows.append((" ".join(said), float(i % 6 == 0)))
    sample = spark.createDataFrame(rows, "text string, label double")
    insults, suspects = toxicity.learn_stems(sample.repartition(5))
    assert list(insults) == ["snirkish"] and list(suspects) == ["quarbel"]
    lexicon = toxicity.Lexicon(insults, suspects)
    assert lexicon.weight("a quarbel") == 0 < lexicon.weight("a quarbel, not a Quarbels") < lexicon.weight("a quarbel. A quarbel")
    assert [kind for kind, _ in lexicon.clauses("quarbel. You are a quarbel")] == ["aimed"]


def _held_out_accuracy(scored, labels, threshold=0.3):
    rows = scored.join(labels, "doc_id").select("score", "label").collect()
    assert all(0 <= r.score <= 1 for r in rows)
    return sum((r.score >= threshold) == (r.label == 1) for r in rows) / len(rows)


@pytest.mark.parametrize("table", ["toxic", "quality"])
def test_held_out_labels_are_predicted(spark, data_root, table):
    folder = f"{data_root}/sf0.01"
    job = toxicity.toxicity_scores if table == "toxic" else quality.quality_scores
    labels = texts.read_table(spark, folder, "labels", "doc_id", table).withColumnRenamed(table, "label")
    assert _held_out_accuracy(job(spark, folder).filter("held_out"), labels) > 0.93


def test_models_without_labels_and_with_odd_texts(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (3, "x"), (None, "you idiot")], "doc_id long, text string")
    none = spark.createDataFrame([], "doc_id long, toxic int, quality int")
    for train, score in ((toxicity.train_toxicity, toxicity.score_toxicity), (quality.train_quality, quality.score_quality)):
        model = train(docs, none)
        assert score(docs, model).filter("score BETWEEN 0 AND 1").count() == 4
        assert score(docs.limit(0), model).isEmpty()


def test_language_model_counts_and_scores(spark):
    rnd = random.Random(6)
    words = ["The", "cat", "cats", "sat", "mat", "é", "on"]
    rows = [(i, " ".join(rnd.choice(words) for _ in range(30)), i % 5 != 0) for i in range(60)]
    rows += [(100, None, True), (101, " \n", False), (102, "catsat unseen", False), (102, "catsat unseen", False),
             (103, "cat mat on " * 100, False), (104, " ".join(rnd.choice(words[:3]) for _ in range(300)), False)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, training boolean")
    counts, total = {}, 0
    for _, text, training in rows:
        for word in [*(text or "").encode().lower().split(), b""] if training else []:
            counts[word] = counts.get(word, 0) + 1
            total += 1
    got = language_model.score_texts(docs.withColumn("said", F.col("text"))).select("row.doc_id", "row.said", "*").collect()
    assert len(got) == len(rows)
    for r in got:
        tokens = [*(r.said or "").encode().lower().split(), b""]
        base = sum(math.log10((counts.get(t, 0) + 0.1) / (total + 0.1 * (len(counts) + 1))) for t in tokens)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(tokens), sum(t in counts for t in tokens), total)
        assert math.isclose(r.base_score, base, rel_tol=1e-9) and r.score < 0
    per_token = {r.doc_id: r.score / r.n_tokens for r in got}
    assert per_token[103] > per_token[104] / 4  # its repeats are learnt as it goes
    assert language_model.score_texts(docs.limit(0)).isEmpty()


def test_next_bytes_are_a_distribution():
    text = b"the cat sat on the mat and the hat that the cat had".split()
    runs, counts = np.unique(language_model.byte_runs([text])[0], return_counts=True)
    pairs = np.zeros((256, 256), np.int64)
    np.add.at(pairs, (runs >> 8 & 255, runs & 255), counts)
    for context in (b" the", b"xthe", b"xxat", b"xxxx", b"cat "):
        # every byte after one context; those that never followed it have no count
        asked = int.from_bytes(context.rjust(language_model.ORDER, b"x"), "big") << 8 | np.arange(256)
        table = np.union1d(runs, asked)
        known = np.zeros(len(table), np.int64)
        known[np.searchsorted(table, runs)] = counts
        scores = language_model.run_log10(table, known, pairs)[np.searchsorted(table, asked)]
        assert 0.7 < sum(10 ** scores) < 1 + 1e-9


def test_known_words_are_scored_by_what_stands_before_them(spark):
    # both orders hold the same known words, but only one of them is how the training texts go
    rows = [(i, f"red apple {i} green pear", True) for i in range(50)] + [(90, "red apple", False), (91, "apple red", False)]
    got = {r.doc_id: r for r in language_model.score_texts(
        spark.createDataFrame(rows, "doc_id long, text string, training boolean")).select("row.doc_id", "*").collect()}
    assert got[90].base_score == pytest.approx(got[91].base_score) and got[90].score > got[91].score + 1


def test_rare_words_are_joined(spark, monkeypatch):
    docs = spark.createDataFrame([(i, f"w{i} common common", i % 3 != 0) for i in range(30)], "doc_id long, text string, training boolean")
    expected = {r.doc_id: r.score for r in language_model.score_texts(docs).select("row.doc_id", "score").collect()}
    monkeypatch.setattr(language_model, "FREQUENT", 5)  # only the commonest words and byte runs are sent to tasks
    monkeypatch.setattr(language_model, "SHARED_RUNS", 5)
    got = language_model.score_texts(docs).select("row.doc_id", "score", F.col("n_known")).collect()
    assert all(math.isclose(r.score, expected[r.doc_id], rel_tol=1e-9) for r in got)


def test_pipeline_keeps_clean_documents(spark, data_root):
    import corpus_pipeline
    folder = f"{data_root}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet").withColumn("score", F.lit("x"))
    columns = docs.columns
    for _, stage in corpus_pipeline.STAGES[:-1]:
        before, docs = docs.count(), corpus_pipeline.materialize(stage(spark, docs, folder), "test-stage")
        assert docs.columns == columns and 0.5 * before < docs.count() <= before
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert packed.select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()


def test_quality_is_learnt_from_all_labelled_texts(spark):
    # One bad text among many good ones, at the id whose hash is the greatest.
    ids = spark.range(25_000).withColumnRenamed("id", "doc_id")
    bad = ids.orderBy(F.xxhash64("doc_id").desc()).first().doc_id
    rows = ids.withColumn("quality", (F.col("doc_id") != bad).cast("int"))
    docs = rows.select("doc_id", F.when(F.col("quality") == 1, "a plain sentence of words").otherwise("$$ ## !!").alias("text"))
    model = quality.train_quality(docs, rows)
    good, worse = model.scores([quality.features(t) for t in (b"a plain sentence of words", b"$$ ## !!")])
    assert good > worse


def test_quantiles_are_exact(spark):
    values = [random.Random(4).random() for _ in range(101)] + [0.5] * 7
    stored = spark.createDataFrame([(v,) for v in values], "v double").repartition(5)
    for share in (0.0, 0.37, 1.0):
        assert quality.quantile(stored, "v", share, len(values)) == np.quantile(values, share)
