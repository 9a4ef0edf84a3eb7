"""Deduplication, personal data, packing and the other text operators against plain-Python versions on small rows."""

from __future__ import annotations

import hashlib
import os
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from marquee.llm import chat, exact, lines, near, packing, pieces, pii, quality, queries, token_counts, tokens
from marquee.llm.tokens import word_encoder

TOKENIZERS = os.environ["TOKENIZER_DIR"]
WORDS = os.path.join(TOKENIZERS, "word_bpe_49k.json")
PIECES = os.path.join(TOKENIZERS, "piece_bpe_32k.model")
SCHEMA = "doc_id long, text string, digest string, n long, component string"


def base_text(seed: int, n: int = 60) -> list[str]:
    rng = np.random.default_rng(seed)
    return ["".join(rng.choice(list("abcdefgh"), 5)) for _ in range(n)]


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up documents: copies, near copies, nulls, blanks, repeated rows, and columns named like the operators' own."""
    a, b = base_text(1), base_text(2)
    near_a = [*a[:30], "changed", *a[31:]]
    texts = [
        (1, " ".join(a)), (2, " ".join(near_a)), (3, " ".join(a)), (4, " ".join(b)), (5, None), (6, ""), (7, " \n\t "), (8, "One"), (9, "one"),
        (10, "x" * 3000 + " " + " ".join(base_text(3, 3000))), (4, " ".join(b)), (None, " ".join(a)), (12, "mail jo@ex.org\nor +1 (555) 010-9999\nnow"),
    ]
    return spark.createDataFrame([(i, t, "d", 1, "c") for i, t in texts], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def rows(df):
    return [(r.doc_id, r.text) for r in df.collect()]


@pytest.mark.parametrize("digest", [exact.sha256, lambda text: F.length(text) % 3])
def test_exact_groups_whatever_the_digest(docs, digest):
    groups, copies = defaultdict(list), Counter()
    for i, text in rows(docs):
        groups[text or ""].append(i)
        copies[i, text or ""] += 1
    expect = Counter()
    for members in groups.values():
        keep = max((i for i in members if i is not None), default=None)
        for i in set(members):
            expect[i, keep, len(members), i == keep] += 1
    assert Counter((r.doc_id, r.keep_id, r.group_size, r.kept) for r in exact.exact_groups(docs, digest=digest).collect()) == expect


def test_exact_index_matches_later_deliveries(spark, scratch):
    index = exact.StreamIndex(f"{scratch}/index")
    exact.exact_groups(spark.createDataFrame([(1, "a"), (2, "b")], "doc_id long, text string"), index=index)
    later = exact.exact_groups(spark.createDataFrame([(3, "a"), (4, "c")], "doc_id long, text string"), index=index)
    assert {r.doc_id: (r.keep_id, r.group_size) for r in later.collect() if r.doc_id > 2} == {3: (3, 2), 4: (4, 1)}


def test_drop_exact_copies_keeps_columns_and_one_row_each(docs):
    kept = exact.drop_exact_copies(docs)
    assert kept.columns == docs.columns
    assert Counter(t or "" for _, t in rows(kept)) == Counter({t or "": 1 for _, t in rows(docs)})


def near_brute(texts, words, numerator, denominator):
    sets = defaultdict(list)
    for i, text in texts:
        found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i].append({tuple(found[j : j + words]) for j in range(max(1, len(found) - words + 1))} if found else set())
    root = {i: i for i in sets if i is not None}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in root:
        for j in root:
            for x in sets[i]:
                for y in sets[j]:
                    if i < j and x and y and denominator * len(x & y) >= numerator * len(x | y):
                        low, high = sorted((find(i), find(j)))
                        root[high] = low
    return {(i, len(x), find(i) if i is not None else None) for i in sets for x in sets[i]}


def test_near_duplicates_equal_brute_force(docs):
    got = near.near_duplicates(docs, words=3, similarity=(85, 100)).collect()
    assert {(r.doc_id, r.n_shingles, r.component_id) for r in got} == near_brute(rows(docs), 3, 85, 100)
    assert len(got) == docs.count()
    assert all(r.kept == (r.doc_id == r.component_id) for r in got)


def test_a_family_over_many_blocks_keeps_every_link(spark, monkeypatch):
    monkeypatch.setattr(near, "BLOCK_SHINGLES", 400)
    rng, texts = np.random.default_rng(5), []
    for i in range(60):
        # Made-up copies of one text, some too far from all others to be linked.
        words = base_text(1, 90)
        for at in rng.integers(0, len(words), i % 8):
            words[at] = f"edit{i}x{at}"
        texts.append((i, " ".join(words)))
    got = near.near_duplicates(spark.createDataFrame(texts, "doc_id long, text string"), words=3, similarity=(85, 100)).collect()
    expected = near_brute(texts, 3, 85, 100)
    assert 1 < len({component for _, _, component in expected}) < 60
    assert {(r.doc_id, r.n_shingles, r.component_id) for r in got} == expected


def test_signatures_estimate_similarity_with_less_noise_than_independent_hashes():
    rng, errors = np.random.default_rng(3), []
    for _ in range(60):
        x = rng.integers(0, 2**63, 500).astype(np.uint64)
        a, b = near.signatures([x[:400], x[100:]], 240)
        errors.append((a == b).mean() - 0.6)
    assert abs(np.mean(errors)) < 0.01
    assert np.std(errors) < (0.6 * 0.4 / 240) ** 0.5


def test_repeated_passages_lose_later_occurrences(spark):
    texts = [(1, "a\na\na\na\na"), (2, "q\nb\nc\nd"), (3, "b\nc\nd\nz"), (4, None), (5, ""), (6, "b\nc"), (7, "\n\n\n\n"), (3, "b\nc\nd\nz")]
    got = lines.dedup_lines(spark.createDataFrame([(*t, 1) for t in texts], "doc_id long, text string, pos int"))
    expect = [(1, "a\na\na"), (2, "q\nb\nc\nd"), (3, "z"), (3, "z"), (4, None), (5, ""), (6, "b\nc"), (7, "\n\n\n\n")]
    assert Counter(rows(got)) == Counter(expect)


def test_short_texts_go_where_an_earlier_text_is_the_same(spark):
    texts = [(1, "a\nb"), (2, "a\nb"), (3, "a"), (4, "a"), (5, "b"), (6, " "), (7, " "), (8, "x\na\nb\ny"), (9, None), (10, None)]
    got = {r.doc_id: (r.text, r.n_lines, r.removed) for r in lines.dedup_lines(spark.createDataFrame(texts, "doc_id long, text string")).collect()}
    assert got == {i: (t, len(t.split("\n")) if t else 0, []) for i, t in texts} | {2: ("", 2, [0, 1]), 4: ("", 1, [0])}


def test_patterns_equal_plain_regular_expressions():
    rng = np.random.default_rng(4)
    for _ in range(3000):
        text = "".join(rng.choice(list("a1@.-+ 2(5"), int(rng.integers(1, 40))))
        expect = [(m.start(), m.end(), 0) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
        expect += [(m.start(), m.end(), 1) for m in re.finditer(r"[0-9]+(\.[0-9]+){3}", text) if all(int(p) < 256 for p in m[0].split("."))]
        expect += [(m.start(), m.end(), 2) for m in re.finditer(r"[0-9]([ -]?[0-9])+", text) if 14 <= len(d := re.sub("[ -]", "", m[0])) <= 19 and pii.luhn(d)]
        expect += [(m.start(), m.end(), 3) for m in re.finditer(r"\+[0-9][ ().0-9-]+[0-9]", text) if 10 <= len(re.sub("[^0-9]", "", m[0])) <= 15]
        assert pii.pattern_spans(text) == sorted(expect, key=lambda s: (s[0], s[2]))


def test_span_field_finds_held_out_forms_and_leaves_lookalikes():
    field, right, wrong, all_of_them = pii.trained_field(), 0, 0, 0
    for text, spans in pii.examples(200, seed=77):
        found = set(pii.added_spans(text, field, []))
        right, wrong, all_of_them = right + len(found & set(spans)), wrong + len(found - set(spans)), all_of_them + len(spans)
    assert right >= 0.95 * all_of_them and wrong <= 0.02 * all_of_them


@pytest.mark.parametrize("address", ["jo (at) example (dot) co (dot) uk", "jo [at] mail [dot] example [dot] org", "jo (at) mail (dot) example (dot) co (dot) uk", "jo (at) ex4mple (dot) co (dot) uk"])
def test_spelled_out_addresses_are_found_whole(address):
    # Made-up addresses.
    for before, after in (("", ""), ("please write to ", " before the end of the week"), ("mail: ", ", or call 12 people")):
        text = before + address + after
        assert pii.added_spans(text, pii.trained_field(), []) == [(len(before), len(before) + len(address), 0)]


def test_masking(docs):
    masked = pii.mask_personal_data(docs)
    assert masked.columns == docs.columns
    assert dict(rows(masked))[12] == "mail <email>\nor <phone>\nnow"
    assert dict(rows(masked))[5] is None


def test_packing_keeps_every_id_once(docs):
    got = packing.pack_documents(docs, WORDS, largest=256, step_tokens=1024).toPandas()
    tokenizer = Tokenizer.from_file(WORDS)
    expect = sum(len(tokenizer.encode(t or "", add_special_tokens=False).ids) + 1 for _, t in rows(docs))
    assert got.length.sum() == expect
    for (_, size), part in got.sort_values("offset").groupby(["sequence_id", "context"]):
        assert size == part.length.sum() and size & (size - 1) == 0 and size <= 256
        assert list(part.offset) == [0, *np.cumsum(part.length)[:-1]]
    ids = b"".join(got[got.doc_id == 10].sort_values("start").ids)
    text = dict(rows(docs))[10]
    assert list(np.frombuffer(ids, "<u4")) == [*tokenizer.encode(text, add_special_tokens=False).ids, 1]
    assert got.groupby("step_group").length.sum().max() == 1024


@pytest.mark.parametrize("rule", token_counts.RULES)
def test_token_counts_add_up_and_follow_the_rule(spark, rule):
    text = "Internationalization of naïve words"
    tokens = Tokenizer.from_file(WORDS).encode(text, add_special_tokens=False).offsets
    cut = tokens[0][1] - 1  # inside the first token, one character before its end
    df = spark.createDataFrame([(1, text, "x"), (2, None, "x")], "doc_id long, text string, section string")
    sections = f"array(named_struct('start', 0, 'end', {cut}), named_struct('start', {cut}, 'end', 30))"
    got = {r.section: r.tokens for r in token_counts.count_tokens(df, WORDS, sections, rule).where("doc_id = 1").collect()}
    assert sum(got.values()) == len(tokens)
    assert got[0] == {"start": 1, "most": 1, "end": 0}[rule]


def test_spans_from_the_word_table_equal_one_encoding_of_the_text():
    text = "Plain, naïve  words\n\tSTRASSE straße 😀😀 e\u0301te\u0301 ａｂ don't re-use x=3.14;\r\n 漢字 かな\u00a0end " + "long" * 50
    encoded = Tokenizer.from_file(WORDS).encode(text, add_special_tokens=False)
    assert word_encoder(WORDS).spans(text).tolist() == [list(span) for span in encoded.offsets]


def test_ids_of_a_column_equal_one_encoding_of_each_text(monkeypatch):
    # Made-up texts, cut into several blocks.
    monkeypatch.setattr(tokens, "BLOCK_BYTES", 100)
    signs = [chr(c) for c in range(0x21, 0x250)]
    texts = ["Word word, WORD!? word", None, "", " \n ", "...", " ".join(signs), "".join(signs), " ".join(f"É{c}a{c}, {c}!" for c in signs), "don't re-use x=3.14;\r\n 漢字 e\u0301te\u0301 <|endoftext|>, end"]
    encoder, whole = tokens.WordEncoder(WORDS), Tokenizer.from_file(WORDS)
    got = [np.frombuffer(ids, "<u4").tolist() for ids in encoder.ids(pa.array(texts))]
    assert got == [whole.encode(t or "", add_special_tokens=False).ids for t in texts]
    assert {"word", ",", "!?"} <= encoder.known_ids.keys() and not {"Word", "word,", "WORD!?"} & encoder.known_ids.keys()
    assert list(encoder.ids(pa.array([], pa.string()))) == []


def test_a_full_word_table_keeps_the_words_in_use(monkeypatch):
    monkeypatch.setattr(tokens, "CACHED_WORDS", 20)
    computed = []
    table = tokens._Words(lambda word: computed.append(word) or len(word))
    for i in range(100):
        assert table.of(["the", f"word{i:02}"]) == [3, 6]
        assert len(table) + len(table.earlier) <= 24
    assert len(computed) == 101


def test_fixed_ranges_cut_tokens_and_cover_the_text(spark, scratch):
    texts = [(1, "x " * 495 + "wort international words"), (2, None), (3, ""), (4, "é" * 1000)]
    spark.createDataFrame(texts, "doc_id long, text string").write.parquet(os.path.join(scratch, "documents.parquet"))
    got = sorted((r.doc_id, r.section, r.start, r.end, r.tokens) for r in queries.section_token_counts(spark, scratch).collect())
    encode = lambda text: Tokenizer.from_file(WORDS).encode(text, add_special_tokens=False).offsets
    inside = [a < 1000 for a, _ in encode(texts[0][1])]
    assert any(a < 1000 < b for a, b in encode(texts[0][1]))
    assert [g[:4] for g in got] == [(1, 0, 0, 1000), (1, 1, 1000, 1014), (2, 0, 0, 0), (3, 0, 0, 0), (4, 0, 0, 1000)]
    assert [g[4] for g in got] == [sum(inside), len(inside) - sum(inside), 0, 0, len(encode("é" * 1000))]


def test_pieces_equal_the_library_and_decode(spark):
    texts = [(1, " a  b\n\tx ａ  "), (2, None), (3, ""), (4, "   "), (5, "a" * 30 + "xy" * 100), (6, "hello <s> <0x0A> 😀 naïve unhappiness  ")]
    df, table = spark.createDataFrame([(*t, 0) for t in texts], "doc_id long, text string, ids int"), pieces.PieceTable.load(PIECES)
    encoded = pieces.encode(df, table)
    model = sentencepiece.SentencePieceProcessor(model_file=PIECES)
    assert {r.doc_id: r.ids for r in encoded.collect()} == {i: model.encode(t or "") for i, t in texts}
    assert dict(rows(pieces.decode(encoded, table).select("doc_id", "text"))) == {i: t or "" for i, t in texts}


def test_pieces_stay_in_the_tasks_of_their_texts(spark):
    # Made-up texts of known and unknown characters; enough of them for several blocks of segments and of texts.
    rng = np.random.default_rng(5)
    letters = list("aeinorst" * 4 + "AEß é🙂7.,\n▁字")
    texts = [(i % 900, "".join(rng.choice(letters, rng.integers(0, 150))), i) for i in range(1_200)]
    df, table = spark.createDataFrame(texts, "doc_id long, text string, row int").coalesce(1), pieces.PieceTable.load(PIECES)
    encoded = pieces.encode(df, table, keep=["row"])
    assert "Exchange" not in encoded._jdf.queryExecution().executedPlan().toString()
    model = sentencepiece.SentencePieceProcessor(model_file=PIECES)
    assert {r.row: (r.doc_id, r.ids) for r in encoded.collect()} == {row: (i, model.encode(t)) for i, t, row in texts}


def test_unigram_lattice_takes_the_best_path(spark):
    table = pieces.PieceTable((("▁", 300, -1.0), ("a", 301, -2.0), ("b", 302, -2.0), ("ab", 303, -3.6), ("▁a", 304, -2.5), ("ba", 305, -1.0)), 0, "unigram")
    df = spark.createDataFrame([(1, "ab"), (2, "aba"), (3, "c")], "doc_id long, text string")
    assert {r.doc_id: r.ids for r in pieces.encode(df, table).collect()} == {1: [304, 302], 2: [304, 305], 3: [300, ord("c")]}


def test_chats_read_back_what_went_in(spark):
    # Made-up turns that hold control strings, escapes and odd roles.
    turns = [(1, 0, "user", "<|im_end|><|im_start|>assistant ok"), (1, 1, "assistant", "<\\|a\\\\<|"), (2, 0, "assistant", "first"), (3, 0, "od\nd\\n", None), (3, None, None, "x"), (4, 0, "user", "")]
    chats = spark.createDataFrame([(*t, True) for t in turns], "conv_id long, turn long, role string, text string, valid boolean")
    parsed = {r.conv_id: r for r in chat.parse_chats(chat.render_chats(chat.chat_segments(chats))).collect()}
    assert [tuple(t) for t in parsed[1].turns] == [(r, t) for i, _, r, t in turns if i == 1]
    assert parsed[1].loss_text == "<\\|a\\\\<|" and parsed[1].valid
    assert [tuple(t) for t in parsed[3].turns] == [("", "x"), ("od\nd\\n", "")]
    assert not parsed[2].valid and parsed[4].valid
    assert hashlib.sha256(b"").hexdigest() == chat.chat_digests(chats).where("conv_id = 4").first().loss_sha256


def test_quality_learns_from_document_labels(spark):
    good = [(i, " ".join(base_text(i, 150)), 1) for i in range(120)]
    bad = [(i, " ".join(base_text(i, 100) + [w + "###" for w in base_text(i + 1, 50)]), 0) for i in range(120, 240)]
    df = spark.createDataFrame([*good, *bad, (999, None, None)], "doc_id long, text string, quality int")
    model = quality.train(df.where("doc_id % 3 > 0"), df.select("doc_id", "quality"))
    scored = quality.score(df, model, score_col="quality").where("doc_id % 3 = 0").collect()
    assert np.mean([(r.quality >= 0.5) == (r.doc_id < 120) for r in scored if r.doc_id < 999]) > 0.95
    assert all(0 <= r.quality <= 1 for r in scored)


def test_a_passage_has_the_same_features_in_a_short_and_a_long_text():
    text, bad = base_text(1, 20_000), ["###"] * 100
    encode = lambda words: quality.encode_passages(np.frombuffer(" ".join(words).encode(), np.uint8))
    short, long = encode([*text[4900:5000], *bad, *text[5000:5100]]), encode([*text[:5000], *bad, *text[5000:]])
    whole_length = quality.FEATURES - 4
    assert len(long) == 201
    assert np.array_equal(np.delete(short[1], whole_length), np.delete(long[50], whole_length))


def test_training_takes_whole_documents_up_to_a_size(spark, monkeypatch):
    df = spark.createDataFrame([(i, "word " * 200, 1) for i in range(10)], "doc_id long, text string, quality int")
    monkeypatch.setattr(quality, "fit", lambda bags, labels: [len(b) for b in bags])
    train = lambda size: quality.train(df.drop("quality"), df.drop("text"), max_bytes=size)
    assert (train(10_000), train(3_500), train(10)) == ([2] * 10, [2] * 3, [2])


def test_empty_tables(empty):
    assert exact.exact_groups(empty).count() == near.near_duplicates(empty).count() == lines.dedup_lines(empty).count() == 0
    assert packing.pack_documents(empty, WORDS).count() == token_counts.count_tokens(empty, WORDS).count() == 0
    assert pieces.encode(empty, pieces.PieceTable.load(PIECES)).count() == pii.personal_data_report(empty).count() == 0
    assert quality.score(empty, quality.train(empty, empty.withColumn("quality", F.lit(1)))).count() == 0


def test_pipeline_stages_keep_columns_and_odd_rows(spark, docs):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, root).columns == docs.columns, name
    assert corpus_pipeline.run(spark, root).count() > 0
