"""Corpus operators against brute force, the tokenizer libraries and odd rows. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from repo_activity.llm import html_text, language_model, leaks, pieces, quality, secret_scan, set_join, token_files, toxicity
from tests.conftest import data_dir

WORD = re.compile("[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, host string, n int, component string"
MODELS = Path(os.environ["TOKENIZER_DIR"])
PIECES = (MODELS / "piece_bpe_32k.model").read_bytes()
BYTES = (MODELS / "byte_bpe_50k.json").read_text()


def prose(seed: int, n: int) -> list[str]:
    draw = random.Random(seed)
    return ["".join(draw.choice(("ba", "ko", "ri", "tu", "les", "én")) for _ in range(draw.randint(1, 4))) for _ in range(n)]


def edited(words: list[str], every: int) -> list[str]:
    return [f"x{i}" if i % every == every - 1 else w for i, w in enumerate(words)]


LONG = prose(1, 300)
ODD = [
    (1, " ".join(LONG)), (2, " ".join(LONG)), (3, " ".join(edited(LONG, 150))), (4, " ".join(edited(LONG, 40))),
    (5, None), (6, ""), (7, " \n\t "), (8, "one two"), (9, "ONE two"), (10, "word " * 3000), (None, " ".join(LONG[:200])),
    (None, None), (11, " ".join(prose(2, 90))), (11, " ".join(prose(3, 90))), (12, " ".join(prose(4, 25))),
    (13, " ".join(prose(4, 25)[:24] + ["end"])), (14, " ".join(prose(4, 25)[:12])), (15, "x" * 50_000), (15, "x" * 50_000),
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, None, "a", None, "h", 1, "c") for i, t in ODD], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def words(text: str | None) -> list[str]:
    return WORD.findall((text or "").lower())


def shingles(text: str | None, n: int) -> frozenset:
    w = words(text)
    return frozenset(tuple(w[i : i + n]) for i in range(max(1, len(w) - n + 1))) if w else frozenset()


@pytest.mark.parametrize("n, percent", [(3, 90), (5, 80)])
def test_components_equal_those_of_all_pairs(docs, n, percent):
    sets = [shingles(t, n) for _, t in ODD]
    group = list(range(len(ODD)))
    for a in range(len(ODD)):
        for b in range(a):
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                group = [group[b] if g == group[a] else g for g in group]
    least = {g: min((i for (i, _), h in zip(ODD, group) if h == g and i is not None), default=None) for g in group}
    want = Counter((i, len(s), least[g]) for (i, _), s, g in zip(ODD, sets, group))
    got = set_join.link_documents(docs, n, percent)
    assert Counter(tuple(r)[:3] for r in got.collect()) == want


def test_small_and_large_sets_find_every_partner():
    keys = set_join.Keys(80)
    draw = random.Random(5)
    for n in [*range(1, 40), 90, 250]:
        own = np.array([draw.getrandbits(64) for _ in range(n)], np.uint64)
        for m in range(-(-80 * n // 100), n + 1):
            new = 0
            while 100 * (m - new - 1) >= 80 * (n + new + 1) and new < m:
                new += 1
            other = np.r_[own[: m - new], np.array([draw.getrandbits(64) for _ in range(new)], np.uint64)]
            assert np.intersect1d(keys.of(np.sort(own)), keys.of(np.sort(other))).size, (n, m, new)


def test_language_model(docs, none):
    held_out = F.coalesce(F.col("doc_id") == 4, F.lit(False))
    got = language_model.score_documents(docs.withColumn("held_out", held_out)).collect()
    count = Counter(w for i, t in ODD if i != 4 for w in [*words(t), None])
    total, kinds = sum(count.values()), len(count)
    want = Counter((i, len(words(t)) + 1, round(sum(math.log10((count[w] + 1) / (total + kinds + 1)) for w in [*words(t), None]), 6)) for i, t in ODD)
    assert Counter((r.doc_id, r.n_tokens, round(r.base_score, 6)) for r in got) == want
    assert all(r.score < 0 and math.isfinite(r.score) for r in got)
    four = next(r for r in got if r.doc_id == 4)
    assert four.score > four.base_score and four.train_tokens == total
    assert language_model.score_documents(none.withColumn("held_out", F.lit(False))).count() == 0


def test_quality_measures(docs, none):
    def measure(text):
        w = WORD.findall(text or "")
        runs = Counter(tuple(w[i : i + 5]) for i in range(len(w) - 4))
        again = {i + k for i in range(len(w) - 4) if runs[tuple(w[i : i + 5])] > 1 for k in range(5)}
        lines = [x for x in (text or "").split("\n") if WORD.search(x)]
        return len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(again)

    got = quality.judge(docs).collect()
    assert Counter((r.doc_id, *(r[c] for c in quality.BASE)) for r in got) == Counter((i, *measure(t)) for i, t in ODD)
    kept = {r.doc_id for r in got if r.kept}
    assert {1, 2, 3, 4, 11} <= kept and not kept & {5, 6, 7, 8, 10}
    assert quality.judge(none).count() == 0


def test_sources_full_of_junk_do_not_raise_their_own_limit(spark):
    # Made-up texts: source 0 has 30 percent junk, source 1 has symbols in all of its texts, the others are clean.
    def text(source, i):
        junk = source == 0 and i % 10 < 3
        return " ".join(w + "#" * (junk or source == 1 and k % 2) for k, w in enumerate(prose(1000 * source + i, 60)))

    rows = [(1000 * s + i, text(s, i), "en", f"s{s}") for s in range(6) for i in range(120)]
    got = quality.judge(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).where("not base_failed").collect()
    assert len(got) > 600
    assert all(r.kept != (r.doc_id < 1000 and r.doc_id % 10 < 3) for r in got)


def test_piece_encoding_equals_the_library(docs):
    import sentencepiece

    library, table = sentencepiece.SentencePieceProcessor(model_proto=PIECES), pieces.PieceTable(PIECES)
    draw = random.Random(7)
    odd = ["<s>a</s><unk>", "▁a  ▁b", "日本 𝔘\x00", "x\r\n\ty"] + ["".join(draw.choice("abcdehinorst  .▁\né,") for _ in range(25)) for _ in range(2000)]
    for text in odd:
        ids = [1, *library.encode(text), 2]
        assert table.encode(text) == ids and table.decode(ids) == library.decode(ids)
    for r in pieces.encode_documents(docs.where("doc_id < 11"), PIECES).collect():
        text = next(t for i, t in ODD if i == r.doc_id) or ""
        assert r.ids == [1, *library.encode(text), 2]
        assert r.decoded_sha256 == hashlib.sha256(library.decode(r.ids).encode()).hexdigest()


def test_piece_encoding_remembers_a_bounded_number_of_pairs(monkeypatch):
    import sentencepiece

    monkeypatch.setattr(pieces, "PAIRS", 20)
    library, table = sentencepiece.SentencePieceProcessor(model_proto=PIECES), pieces.PieceTable(PIECES)
    draw = random.Random(8)
    for _ in range(300):
        text = "".join(draw.choice("abcdehinorst ") for _ in range(25))
        assert table.encode(text) == [1, *library.encode(text), 2]
        assert len(table.pairs) <= 20


def test_token_files_give_back_all_ids(docs, none):
    from tokenizers import Tokenizer

    library = Tokenizer.from_str(BYTES)
    got = sorted(token_files.tokenise(docs, BYTES).collect(), key=lambda r: r.start)
    assert [r.doc_id or 0 for r in got] == sorted(i or 0 for i, _ in ODD)
    assert [r.start for r in got] == np.cumsum([0] + [r.n_tokens for r in got])[:-1].tolist()
    ids = [np.array([*library.encode(t or "", add_special_tokens=False).ids, 0], "<u4") for _, t in ODD]
    assert Counter((r.n_tokens, r.ids_crc32) for r in got) == Counter((len(x), zlib.crc32(x.tobytes())) for x in ids)
    special = ["a  <|endoftext|> b", "x\x1c y", "don't  stop", "ª² é 　z"]
    coded = token_files.ByteTokenizer(BYTES).encode_texts(special)
    assert [np.frombuffer(c, "<u4").tolist() for c in coded] == [library.encode(t, add_special_tokens=False).ids for t in special]
    assert token_files.tokenise(none, BYTES).count() == 0


def test_rising_sequences():
    for values in ([0], [0, 0, 0], [5, 5, 9, 1 << 40], sorted(random.Random(1).choices(range(10**6), k=3000))):
        coded = token_files.EliasFano.from_bytes(token_files.EliasFano.of(np.array(values)).to_bytes())
        assert coded.values().tolist() == values
        assert [coded.select(i) for i in range(0, len(values), 7)] == values[::7]


def test_secrets(docs):
    # Invented credentials, made up for this test.
    text = 'é password = "abc123" Token:xy AKIA' + "A1" * 10 + " " + "0f" * 14 + " pwd: Xk29vQ!pLz7w-9 pwd: password1"
    spans = secret_scan.find_secrets(text)
    assert [(k, text[a:b]) for k, a, b in spans] == [
        ("assign", 'password = "abc123'), ("access", "AKIA" + "A1" * 10), ("hex", "0f" * 14), ("guess", "Xk29vQ!pLz7w-9")]
    assert "abc123" not in secret_scan.redact(text, spans)
    assert secret_scan.guesses("password1") < 6 < 12 < secret_scan.guesses("Xk29vQ!pLz7w")
    assert all(r.secrets == [] for r in secret_scan.scan(docs).collect())


def test_secrets_after_every_credential_word(spark):
    # Invented credentials, made up for this test.
    names = ("password", "passwd", "secret", "token", "apikey", "api_key", "passphrase", "passcode", "pwd", "credential", "credentials",
             "auth", "api key", "access-key", "private_key", "secret key")
    signs = ("=", ": ", "' = '", '":"', " " * 9 + "=> ", " is ", "\n:\t", " " * 30 + "= ")
    texts = [f"{case(name)}{sign}{value}" for name in names for case in (str.lower, str.upper, str.title) for sign in signs
             for value in ("hunter22", "Xk29vQ!pLz7w-9é")]
    got = secret_scan.scan(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    want = {i: secret_scan.find_secrets(t) for i, t in enumerate(texts)}
    assert {r.doc_id: [tuple(s) for s in r.secrets] for r in got} == want
    assert all(want[texts.index(t)] for t in ("password=hunter22", "PASSWD=hunter22", "token" + " " * 30 + "= hunter22"))
    hidden = secret_scan.scan(spark.createDataFrame([(1, "my password=hunter22 ok")], "doc_id long, text string"), redacted=True)
    assert hidden.first().text == "my [secret] ok"


def test_leaks(spark, docs, none):
    items = spark.createDataFrame([(1, " ".join(LONG[100:140])), (2, " ".join(prose(9, 30))), (3, None), (4, "")], "item_id long, text string")
    got = {(r.doc_id, r.item_id): r for r in leaks.find_leaks(docs, items).collect()}
    assert set(got) == {(1, 1), (2, 1), (3, 1), (4, 1), (None, 1)}
    assert (got[1, 1].score, got[1, 1].start_word, got[1, 1].end_word) == (1.0, 100, 140)
    assert leaks.find_leaks(none, items).count() == leaks.find_leaks(docs, items.limit(0)).count() == 0


def test_edited_copies_are_leaks_beside_a_full_copy(spark):
    item = prose(50, 40)
    copies = [(i, " ".join(prose(60 + i, 30) + edited(item, 7) + prose(80 + i, 30))) for i in range(10)]
    docs = spark.createDataFrame([*copies, (10, " ".join(item))], "doc_id long, text string")
    got = leaks.find_leaks(docs, spark.createDataFrame([(1, " ".join(item))], "item_id long, text string")).collect()
    assert {r.doc_id for r in got} == set(range(11))


def test_toxicity_on_held_out_texts(spark, none):
    rows = [(i, " ".join(prose(i, 40) + (["nastyword"] if i % 4 == 0 else []))) for i in range(800)]
    docs = spark.createDataFrame([*rows, (900, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(600)] + [(None, 1), (3, None)], "doc_id long, toxic int")
    got = {r.doc_id: r.score for r in toxicity.score(docs, toxicity.fit(docs, labels)).collect()}
    assert all((got[i] >= 0.3) == (i % 4 == 0) for i in range(600, 800)) and 0 <= got[900] < 0.3
    assert toxicity.score(none, toxicity.fit(none, labels)).count() == 0


def test_main_text(spark):
    page = ('<html><head><title>t</title></head><body><nav><a href=x>menu</a></nav><div class="post-{0}"><h1>Head {0}</h1><p>One &amp; <b>two<br>'
            '<p>three\n four</p><div class="comments">no</div><script>"</p>"</script></div><aside>side</aside><footer>foot</footer></body></html>')
    pages = [(1, "http://h/1", page.format(1)), (2, "http://h/2", page.format(2)), (3, None, None), (4, "x", ""), (5, "http://g/", "plain &lt;text")]
    got = {r.page_id: r.text for r in html_text.extract(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert got == {1: "Head 1 One & two three four", 2: "Head 2 One & two three four", 3: "", 4: "", 5: "plain <text"}


def body_text(body: str) -> str:
    return html_text.main_text(html_text.read_page(f"<html><body>{body}</body></html>"), None)


def test_articles_in_containers_named_after_their_sidebar():
    text = "Some words of an article. " * 20
    article, side = f"<p>{text}</p>", '<div class="sidebar"><p>Side text</p></div>'
    for name in ("content has-sidebar", "elementor-widget-text", "search-results", "widget", "social"):
        assert body_text(f'<div class="{name}">{article}</div>{side}') == text.strip(), name
        assert body_text(f'<div class="{name}"><article>{article}</article>{side}</div>') == text.strip(), name
    for name in ("sidebar", "comments-area", "site-footer", "share-buttons", "widget widget_text", "related-posts"):
        assert body_text(f'<article>{article}<div class="{name}"><p>Other text</p></div></article>') == text.strip(), name
    assert body_text(f'<div class="post">{article}</div><div class="comments"><div class="widget"><article>{article * 3}</article></div></div>') == text.strip()


def test_articles_inside_a_form():
    text = "Some words of an article. " * 20
    form = "<form><p>Your name</p><select><option>one</option></select><button>Send</button></form>"
    assert body_text(f"<form><div><p>{text}</p></div><select><option>one</option></select></form>") == text.strip()
    assert body_text(f"<form><article><p>{text}</p></article></form><p>Imprint</p>") == text.strip()
    assert body_text(f"<div><p>{text}</p>{form}</div>") == text.strip()
    assert body_text(f"<article><p>{text}</p>{form}</article>") == text.strip()


def test_articles_stay_whole_around_their_longest_part():
    lead, rest = "A lead of some words. " * 15, "The rest of the article. " * 60
    whole = f"Head {lead}{rest}".strip()
    assert body_text(f"<article><h1>Head</h1><p>{lead}</p><section><p>{rest}</p></section></article><p>Imprint</p>") == whole
    assert body_text(f'<div class="page"><h1>Head</h1><div class="lead"><p>{lead}</p></div><div class="text"><p>{rest}</p></div></div>') == whole
    assert body_text(f'<div class="page"><div>Menu of things</div><div class="text"><p>{rest}</p></div></div>') == rest.strip()


def test_pipeline(spark, docs):
    tables = data_dir("sf0.001")
    rows = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        rows = stage(spark, rows, tables)
        assert rows.columns == list(corpus_pipeline.COLUMNS)
    assert {1, 11} <= {r.doc_id for r in rows.collect()} and rows.where("doc_id in (2, 3, 5, 10)").count() == 0
    assert corpus_pipeline.run(spark, tables).where("n_tokens < 3").count() == 0
