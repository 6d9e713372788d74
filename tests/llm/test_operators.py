"""The text operators against brute force, exact round trips and held-out labels, on small made-up tables."""

from __future__ import annotations

import base64
import gzip
import hashlib
import os
import re
import zlib
from itertools import groupby

import numpy as np
import pytest
import xxhash

from stagewise.llm import (
    components,
    language_id,
    line_templates,
    near_duplicates,
    packing,
    perplexity,
    quality_rules,
    repeated_passages,
    unigram_pieces,
    vector_search,
    web_archive,
)

DOCS = "doc_id long, text string, lang string, component_id string"
RANDOM = np.random.default_rng(5)


def prose(words: int, letters: str = "abcdefg") -> str:
    return " ".join("".join(RANDOM.choice(list(letters), RANDOM.integers(2, 7))) for _ in range(words))


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    """Null, empty, blank, very long and repeated texts, near copies, shared passages and runs of one word."""
    passage, base = prose(70), prose(300)
    rows = [None, "", " \t\n", "one", "One", prose(40_000), base, base, base.replace(" a", " b", 1), prose(20) + " " + passage + "\n" + prose(30),
            passage + " " + prose(9), "la " * 400, "x " + "la " * 120 + "y", "ab cd " * 90, "Straße ça 日本　語 <|endoftext|> " + passage, prose(50), passage]
    return dict(enumerate(rows))


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(k, t, "aa", "clash") for k, t in texts.items()]
    return spark.createDataFrame(rows + rows[5:7], DOCS)  # two rows twice


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], DOCS)


def test_fingerprint_is_the_majority_of_shingle_hashes(texts):
    for text in texts.values():
        words = words_of("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
        shingles = [" ".join(words[k:k + 3]) for k in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        bits = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        assert near_duplicates.fingerprint((text or "").encode()) == bits


@pytest.mark.parametrize("cell_rows", [4096, 8])
def test_near_links_join_what_brute_force_joins(spark, cell_rows):
    centres = RANDOM.integers(0, 2 ** 63, 12)
    bits = np.unique([c ^ (1 << int(a)) ^ (1 << int(b)) for c in centres for a, b in RANDOM.integers(0, 63, (30, 2))])
    group = list(range(len(bits)))
    for a in range(len(bits)):
        for b in range(a):
            if int(bits[a] ^ bits[b]).bit_count() <= 3 and group[a] != group[b]:
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = [new if g == old else g for g in group]
    points = spark.createDataFrame([(k, int(b)) for k, b in enumerate(bits)], "node long, bits long")
    found = {r.node: r.component for r in components.smallest_reachable(near_duplicates.near_links(points, 3, cell_rows)).collect()}
    assert [found.get(k, k) for k in range(len(bits))] == group


def test_near_duplicate_groups(docs, nothing, texts):
    rows = near_duplicates.near_duplicate_groups(docs).collect()
    groups = {r.doc_id: r.component_id for r in rows}
    assert len(rows) == len(texts) + 2 and groups[0] == groups[1] == groups[2] == 0
    assert groups[4] == 3 and groups[6] == groups[7] == 6 and groups[15] == 15
    kept = near_duplicates.without_near_duplicates(docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {k for k, g in groups.items() if k == g}
    assert near_duplicates.near_duplicate_groups(nothing).count() == 0


def test_repeated_passages_equal_brute_force(docs, nothing, texts):
    seen: set[tuple] = set()
    expected = {}
    for name, text in texts.items():
        words = words_of(text)
        windows = [tuple(words[k:k + 50]) for k in range(len(words) - 49)]
        gone = {k + j for k, w in enumerate(windows) if w in seen for j in range(50)}
        seen |= set(windows)
        kept = " ".join(w for k, w in enumerate(words) if k not in gone)
        expected[name] = (len(words), len(gone), hashlib.sha256(kept.encode()).hexdigest())
    rows = repeated_passages.passage_digests(docs).collect()
    assert len(rows) == len(texts) + 2 and all(expected[r.doc_id] == (r.n_words, r.n_removed, r.kept_sha256) for r in rows)
    cut = repeated_passages.without_repeated_passages(docs)
    assert cut.columns == docs.columns
    for row in cut.collect():
        assert hashlib.sha256(" ".join(words_of(row.text)).encode()).hexdigest() == expected[row.doc_id][2]
        assert expected[row.doc_id][1] or row.text == texts[row.doc_id]
    assert repeated_passages.passage_digests(nothing).count() == 0


def test_recurring_lines(spark, nothing):
    rows = [(k, f"{prose(12)}\nVisit number {k} of the shop today\n\n{prose(9)}", "aa", "clash") for k in range(8)]
    rows += [(20, None, "aa", ""), (21, "", None, ""), (22, "Visit number 7 of the shop today", "aa", "")]
    found = line_templates.without_recurring_lines(spark.createDataFrame(rows, DOCS), min_documents=5)
    texts = {r.doc_id: (r.text, r.n_dropped_lines) for r in found.collect()}
    assert texts[0] == (rows[0][1], 0) and texts[20] == (None, 0) and texts[21] == ("", 0) and texts[22] == ("", 1)
    for k in range(1, 8):
        first, _, *rest = rows[k][1].split("\n")
        assert texts[k] == ("\n".join([first, *rest]), 1)
    assert line_templates.without_recurring_lines(nothing).count() == 0


def dropped_lines(spark, lines: list[str]) -> int:
    """How many of the lines go, each in a document of its own."""
    rows = spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")
    return line_templates.without_recurring_lines(rows).agg({"n_dropped_lines": "sum"}).first()[0]


def test_common_values_do_not_hide_a_recurring_line(spark):
    footers = [f"Posted to our site in {'abcdefgh'[k % 8]} by {'stuvwxyz'[k // 8 % 8]}{'klmnopqrst'[k // 64 % 10]}" for k in range(4000)]
    assert dropped_lines(spark, footers) == 3999
    rare = [f"Posted to our friends near {'ABCDEFGH'[k % 8]} for {'STUVWXYZ'[k // 8]}" for k in range(64)]
    assert dropped_lines(spark, footers + rare) == 3999 + 63


def test_lines_full_of_numbers_go_if_they_recur(spark):
    # made up for the test
    assert dropped_lines(spark, ["Tel: 030 123456 Fax: 030 123457"] * 9) == 8
    assert dropped_lines(spark, ["Page 3 of 10"] * 9 + ["2024"] * 6) == 13
    assert dropped_lines(spark, [f"{k} {k + 1} {k + 2} {k + 3} {k + 4}" for k in range(20)]) == 0


def test_tabs_separate_tokens(spark):
    lines = ["Copyright {} Acme Inc".format(2000 + k).replace(" ", " \t\x0b\f\r"[k % 5]) for k in range(20)]
    assert dropped_lines(spark, lines) == 19


def test_a_common_opening_alone_does_not_recur(spark):
    sentences = [f"It was a {a}{b} {b}{a}." for a in "bcdfg" for b in "hjkl"]
    assert dropped_lines(spark, sentences) == 0
    assert dropped_lines(spark, [*sentences, *["It was a cold night."] * 6, *[f"Chapter {k}" for k in range(9)]]) == 5


def test_packing_is_gapless_and_keeps_every_token(docs, nothing, texts):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rows = packing.pack_documents(docs).collect()
    for name, text in texts.items():
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [0], "<u4")
        pieces = sorted({(r.piece, r.start, r.length, r.ids_crc32) for r in rows if r.doc_id == name})
        assert sum(p[2] for p in pieces) == len(ids) and all(p[2] == 2048 for p in pieces[1:])
        assert all(zlib.crc32(ids[s:s + n].tobytes()) == c for _, s, n, c in pieces)
    for _, sequence in groupby(sorted(rows, key=lambda r: (r.sequence_id, r.offset)), key=lambda r: r.sequence_id):
        end = 0
        for piece in sequence:
            assert piece.offset == end
            end += piece.length
        assert end <= 2048
    assert packing.pack_documents(nothing).count() == 0


def test_plan_uses_every_piece_and_fills_exactly():
    counts = {7: 3, 5: 2, 3: 5, 2: 2, 1: 1, 10: 2}
    plan = packing.plan_sequences(counts, 10)
    used: dict[int, int] = {}
    for lengths, times in plan:
        assert sum(lengths) <= 10
        for length in lengths:
            used[length] = used.get(length, 0) + times
    assert used == counts and sum(t for _, t in plan) == -(-sum(k * n for k, n in counts.items()) // 10)


def test_language_of_held_out_texts(spark, nothing):
    rows = [(k, prose(30, "abcdeg " if k % 2 else "mnopqr "), "first" if k % 2 else "second", "") for k in range(400)]
    docs = spark.createDataFrame(rows + [(900, None, "first", ""), (901, "123 !!", None, ""), (902, "", "second", "")], DOCS)
    model = language_id.fit_language_model(docs.where(~language_id.held_out()))
    found = {r.doc_id: r for r in language_id.identify_languages(docs, model).collect()}
    assert all(found[k].lang_pred == "und" and found[k].score == 0 for k in (900, 901, 902))
    assert np.mean([found[k].lang_pred == lang and 0 < found[k].score <= 1 for k, _, lang, _ in rows if zlib.crc32(str(k).encode()) % 3 == 1]) > 0.95
    unknowing = language_id.fit_language_model(nothing)
    assert {r.lang_pred for r in language_id.identify_languages(docs, unknowing).collect()} == {"und"}


def test_every_labelled_language_is_learned(spark):
    pairs = [a + b for a in "abcdefghij" for b in "klmnopq"]
    rows = spark.createDataFrame([(30 * k + n, prose(30, pair), pair, "") for k, pair in enumerate(pairs) for n in range(30)], DOCS)
    model = language_id.fit_language_model(rows)
    assert model.languages == pairs
    found = language_id.identify_languages(rows, model).join(rows, "doc_id")
    assert found.where("lang_pred = lang").count() > 0.95 * 30 * len(pairs)


def test_every_language_has_its_own_threshold(spark):
    rows = spark.createDataFrame([(20 * k + n, prose(20), f"l{k:02}", "") for k in range(70) for n in range(20)], DOCS)
    found = perplexity.judge_perplexity(rows, rows.selectExpr("doc_id", "1 as quality"))
    assert found.select("lang", "threshold").distinct().count() == 70 == found.select("threshold").distinct().count()


def test_a_single_trusted_text_sets_its_languages_threshold(spark):
    rows = [(k, prose(20), "aa", "") for k in range(20)] + [(100 + k, prose(20, "uvwxyz"), f"r{k}", "") for k in range(8)]
    rows = spark.createDataFrame(rows, DOCS)
    found = perplexity.judge_perplexity(rows, rows.selectExpr("doc_id", "1 as quality"))
    assert found.select("threshold").distinct().count() == 9


def test_quality_counts_and_verdicts(spark, docs, texts, nothing):
    labels = spark.createDataFrame([(k, k % 2) for k in range(300)], "doc_id long, quality int")
    # made-up junk: words with signs behind them
    rows = [(k, prose(80) if k % 2 else prose(80).replace(" ", "%% "), "aa", "") for k in range(600)]
    known = spark.createDataFrame(rows, DOCS)
    model = quality_rules.fit_quality_model(known, labels)
    kept = {r.doc_id: r.kept for r in quality_rules.judge_quality(known, model).collect()}
    assert np.mean([kept[k] == bool(k % 2) for k in range(300, 600)]) > 0.97
    for row in quality_rules.judge_quality(docs, model).collect():
        text, words = texts[row.doc_id] or "", words_of(texts[row.doc_id])
        windows = [tuple(words[k:k + 3]) for k in range(len(words) - 2)]
        counts: dict[tuple, int] = {}
        for w in windows:
            counts[w] = counts.get(w, 0) + 1
        repeated = len({k + j for k, w in enumerate(windows) if counts[w] > 1 for j in range(3)})
        lines = [x for x in text.split("\n") if words_of(x)]
        assert (row.n_words, row.word_chars, row.n_symbols) == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)))
        assert (row.n_dup_lines, row.n_repeat_words) == (len(lines) - len(set(lines)), repeated)
        assert row.base_failed == (len(words) < 50 or 100 * repeated > 50 * len(words)) and not (row.base_failed and row.kept)
    assert quality_rules.judge_quality(docs, quality_rules.fit_quality_model(nothing, labels.limit(0))).where("kept = base_failed").count() == 0


def test_kneser_ney_gives_distributions(spark):
    texts = [*(prose(60) for _ in range(5)), "", None, "é" * 9]
    model = perplexity.kneser_ney(perplexity.count_grams(spark.createDataFrame([(t,) for t in texts], "text string")))
    weights = {r.key: r.weight for r in model.collect()}
    for context in (b"\n\n\n\n", b"\n\n\na", b"ab c", b"zzzz", b"zz a", texts[0].encode()[5:9]):
        grams = (int.from_bytes(context, "big") << 8) + np.arange(256)
        logs = sum(np.array([weights.get(k, 0) for k in keys.tolist()]) for keys in perplexity.weight_keys(grams))
        assert np.isclose((np.exp(logs) / 256).sum(), 1, atol=1e-4)


def test_losses_do_not_depend_on_shards(spark, docs):
    docs = docs.select("doc_id", "lang", "text")
    model = perplexity.kneser_ney(perplexity.count_grams(docs))
    few, many = (sorted((r.doc_id or -1, r.size, round(r.loss, 3)) for r in perplexity.text_losses(docs, model, n).collect()) for n in (10**6, 2000))
    assert len(few) == docs.count() and np.allclose(few, many, atol=0.01)


def test_perplexity_rejects_what_trusted_texts_are_not_like(spark, docs, nothing):
    rows = [(k, prose(80, "abcde") if k % 10 else prose(80, "#;X9"), "aa" if k % 3 else None, "") for k in range(300)]
    table = spark.createDataFrame(rows + [(900, None, "bb", ""), (901, "", "aa", "")], DOCS)
    labels = spark.createDataFrame([(k, int(k % 10 > 0)) for k in range(150)], "doc_id long, quality int")
    kept = {r.doc_id: r.kept for r in perplexity.judge_perplexity(table, labels).collect()}
    assert kept[900] and kept[901] and np.mean([kept[k] == bool(k % 10) for k in range(300)]) > 0.97
    assert perplexity.judge_perplexity(docs, labels.limit(0)).where("not kept").count() == 0
    assert perplexity.judge_perplexity(nothing, labels).count() == 0


def test_nearest_vectors_equal_brute_force(spark):
    vectors = RANDOM.normal(size=(300, 40)).round(1)
    vectors[50:60] = vectors[40]  # ties
    rows = [(k, v.tolist()) for k, v in enumerate(vectors)] + [(900, None), (901, [1.0, None]), (902, [float("nan")] * 40), (903, [1.0, 2.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found: dict[int, list] = {}
    for r in sorted(vector_search.nearest_vectors(table.where("vec_id % 20 == 0"), table, 7).collect(), key=lambda r: r["rank"]):
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    whole = np.floor(64 * vectors.astype(np.float32).astype(np.float64)).astype(int)
    for k in range(0, 300, 20):
        scores = whole @ whole[k]
        assert found.pop(k) == [(j, scores[j]) for j in np.lexsort((np.arange(300), -scores)) if j != k][:7]
    assert not found


@pytest.mark.parametrize("compression", ["none", "gzip"])
def test_archives_round_trip(spark, tmp_path, compression):
    long = "é日" * 30_000
    htmls = [None, "", "<p>a</p>", "<p>a</p>", long, "x\r\n\r\nWARC/1.1\r\n\r\n", long, "0\r\n\r\n", "<p>a</p>"]
    pages = spark.createDataFrame([(k, None if k == 2 else f"http://a.example/{k}\n?q= b", h, "clash") for k, h in enumerate(htmls)], "page_id long, url string, html string, digest string")
    web_archive.write_archives(pages, str(tmp_path / "archive"), compression=compression)
    rows = {r.page_id: r for r in web_archive.read_archives(spark, str(tmp_path / "archive")).collect()}
    for k, html in enumerate(htmls):
        payload, last = (html or "").encode(), max(j for j, h in enumerate(htmls) if (h or "") == (html or ""))
        assert (rows[k].payload_bytes, rows[k].payload_digest) == (len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode())
        assert (rows[k].record_type, rows[k].refers_to) == (("response", None) if last == k else ("revisit", last))


def test_archives_of_other_writers(spark, tmp_path):
    """Other ids, types of record, framings and header styles; all records are made up for this test."""
    def record(kind: str, name: str, block: bytes, *more: str) -> bytes:
        head = "\r\n".join(["WARC/1.0", f"WARC-Type: {kind}", f"WARC-Record-ID:<urn:uuid:{name}>", *more, f"content-length:  {len(block)}"])
        return head.encode() + b"\r\n\r\n" + block + b"\r\n\r\n"

    http = b"HTTP/1.1 200 OK\r\n"
    chunks = b"3;x=y\r\nabc\r\n2\r\nde\r\n0\r\nExpires: never\r\n\r\n"
    records = [
        record("warcinfo", "info", b"software: none"), record("request", "ask", b"GET / HTTP/1.1\r\n\r\n"),
        record("response", "plain", http + b"Content-Length: 5\r\n\r\nabcde", "WARC-Target-URI: http://a.example/", "X-Long: one", "  two"),
        record("response", "framed", http + b"transfer-encoding: Chunked\r\n\r\n" + chunks),
        record("response", "unframed", http + b"Transfer-Encoding: chunked\r\n\r\n<p>abcde"),
        record("response", "dns", b"a.example. 60 IN A 192.0.2.1"),
        record("revisit", "again", http + b"\r\n", "WARC-Refers-To: <urn:uuid:plain>", "WARC-Payload-Digest: sha1:ABC"),
        record("metadata", "long", b"fetch", "WARC-Segment-Number: 1"),
        record("continuation", "long2", b"Time", "WARC-Segment-Number: 2", "WARC-Segment-Origin-ID: <urn:uuid:long>", "WARC-Segment-Total-Length: 9"),
    ]
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.warc.gz").write_bytes(b"".join(map(gzip.compress, records)))
    rows = {r.record_id[10:-1]: tuple(r)[1:] for r in web_archive.read_records(spark, str(tmp_path / "in")).collect()}
    digest = web_archive.payload_digest
    assert rows == {
        "plain": ("http://a.example/", "response", None, 5, digest(b"abcde")),
        "framed": (None, "response", None, 5, digest(b"abcde")),
        "unframed": (None, "response", None, 8, digest(b"<p>abcde")),
        "dns": (None, "response", None, 28, digest(b"a.example. 60 IN A 192.0.2.1")),
        "again": (None, "revisit", "<urn:uuid:plain>", None, "ABC"),
    }
    with pytest.raises(ValueError):
        list(web_archive.parse_records(records[2][:-9]))


def test_pieces_are_the_most_likely_and_restore_the_text(docs, texts, nothing):
    pieces = {b" a": 256, b"ab": 257, b" ab": 258, b"b": 259, b"  ": 260, "é".encode(): 261, b"abb": 262}
    scores = np.concatenate([np.zeros(256), -np.array([1.0, 2.5, 2.0, 3.0, 4.0, 1.0, 2.2])])
    trie = unigram_pieces.PieceTrie(pieces, scores, list(range(256)))
    costs = {trie.decode(np.array([32, k]))[0:].encode(): trie.scores[k] for k in pieces.values()}

    def best(word: bytes) -> float:
        chart = [0.0] + [-np.inf] * len(word)
        for end in range(1, len(word) + 1):
            for start in range(end):
                part = word[start:end]
                chart[end] = max(chart[end], chart[start] + costs.get(part, trie.scores[0] if len(part) == 1 else -np.inf))
        return chart[-1]

    words = [b" ab", b" abb", b"   abbab", " éa".encode(), b" ", b"zz" * 40]
    assert [round(float(trie.scores[np.frombuffer(ids, "<i4")].sum()), 6) for ids in trie.segment(words)] == [round(best(w), 6) for w in words]
    whole = unigram_pieces.load_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    rows = unigram_pieces.encode_texts(docs, whole).collect()
    assert len(rows) == len(texts) + 2 and all(r.restored and r.n_pieces == len(r.ids) for r in rows)
    assert all(whole.decode(np.array(r.ids)) == (texts[r.doc_id] or "") for r in rows)
    assert unigram_pieces.encode_texts(nothing, whole).count() == 0
