"""Corpus operators against brute-force versions, round trips and odd rows."""

from __future__ import annotations

import collections
import hashlib
import itertools
import math
import os
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from servicerlake.llm import (
    byte_bpe, chat, decontaminate, jaccard_join, language, language_model, page_text, quality_model, quality_rules,
    token_files,
)
from servicerlake.llm.graph import connected_components
from servicerlake.llm.pieces import SPLIT_PATTERN, WordEncoder
from made_up_text import prose

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def shingle_set(text):
    words = WORD.findall((text or "").translate(LOWER))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute_components(rows):
    """(id, set size, least linked id) by comparing all pairs."""
    sets = [shingle_set(text) for _, text in rows]
    root = list(range(len(rows)))

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= 75 * len(a | sets[j]):
                root[find(i)] = find(j)
    ids = collections.defaultdict(list)
    for i, (doc, _) in enumerate(rows):
        ids[find(i)].append(doc)
    return sorted(((doc, len(sets[i]), min((x for x in ids[find(i)] if x is not None), default=None))
                   for i, (doc, _) in enumerate(rows)), key=str)


def collected(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=str)


def test_near_duplicates_equal_brute_force(spark, odd_documents):
    rows = [(r.doc_id, r.text) for r in odd_documents.collect()]
    assert collected(jaccard_join.near_duplicates(odd_documents), "doc_id", "n_shingles", "component_id") == brute_components(rows)


def test_near_duplicates_links_edited_copies_and_not_shared_passages(spark):
    base, passage = prose(9, 120).split(), prose(4, 60)
    copies = [(i, " ".join(base[:i] + [f"edit{i}"] + base[i + 1:])) for i in range(40)]
    sharing = [(100 + i, passage + " " + prose(50 + i, 60)) for i in range(40)]
    borderline = [(200 + k, " ".join(base[:120 - k])) for k in range(0, 60, 5)]
    rows = copies + sharing + borderline
    found = jaccard_join.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert collected(found, "doc_id", "n_shingles", "component_id") == brute_components(rows)


def test_near_duplicates_links_pages_that_differ_in_widespread_passages_only(spark):
    # Each pair of pages has a short article and a passage of its own, and one of two endings that are on many pages.
    endings, pages, widespread = [prose(700, 10), prose(701, 10)], [], []
    for k in range(8):
        passage = prose(720 + k, 70)
        pages += [(2 * k + i, f"{prose(740 + k, 20)} {passage} {ending}") for i, ending in enumerate(endings)]
        last = " ".join(passage.split()[-4:])
        widespread += [passage] + [f"{last} {ending}" for ending in endings] * 8
    rows = pages + [(100 + i, " ".join([prose(760 + i, 900), *widespread])) for i in range(12)]
    want = brute_components(rows)
    assert [component for doc, _, component in sorted(want)[:16]] == [doc // 2 * 2 for doc in range(16)]
    found = jaccard_join.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert collected(found, "doc_id", "n_shingles", "component_id") == want


def test_near_duplicates_do_not_compare_all_documents_that_quote_a_passage(spark, monkeypatch):
    rows = [(i, prose(4, 90) + " " + " ".join(f"own{i}x{k}" for k in range(260))) for i in range(40)]
    compared, verified = [], jaccard_join._verified

    def counted(pairs, *rest):
        compared.append(pairs.count())
        return verified(pairs, *rest)

    monkeypatch.setattr(jaccard_join, "_verified", counted)
    # With so few counters the passage stands out as little as in a very large corpus.
    monkeypatch.setattr(jaccard_join, "COUNTERS", 64)
    found = jaccard_join.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert collected(found, "doc_id", "n_shingles", "component_id") == brute_components(rows)
    assert sum(compared) < len(rows)


def test_one_row_of_each_group_stays(spark, odd_documents, tmp_path):
    odd_documents.write.parquet(str(tmp_path / "docs"))
    stored = spark.read.parquet(str(tmp_path / "docs"))
    kept = jaccard_join.without_near_duplicates(stored)
    assert kept.columns == stored.columns
    assert collections.Counter(shingle_set(r.text) != set() for r in kept.collect()) == {True: 6, False: 3}


def test_connected_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(1, 60)] + [(100, 101), (7, 7)], "a long, b long")
    assert collected(connected_components(edges), "node", "component") == sorted(
        [(i, 1) for i in range(1, 61)] + [(100, 100), (101, 100)], key=str)


def test_benchmark_matches_equal_brute_force(spark, odd_documents):
    items = [(1, prose(5, 400).split(" ", 100)[-1]), (2, prose(77, 30)), (3, None), (4, "two words"), (None, prose(1, 20)),
             (5, " ".join(prose(3, 30).split()[:20] + ["other"] * 6))]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    want = {(r.doc_id, i) for r in odd_documents.collect() for i, text in items
            if shingle_set(text) and 100 * len(shingle_set(text) & shingle_set(r.text)) >= 75 * len(shingle_set(text))}
    assert collected(decontaminate.benchmark_matches(odd_documents, benchmark), "doc_id", "item_id") == sorted(want, key=str)
    clean = decontaminate.without_benchmark(odd_documents, benchmark)
    assert clean.columns == odd_documents.columns
    hit = {doc for doc, _ in want}
    assert clean.count() == sum(r.doc_id not in hit for r in odd_documents.collect())


def test_short_benchmark_items_are_found_inside_longer_documents(spark):
    documents = spark.createDataFrame([(1, "It is the  Blue whale that sings at night"), (2, "blue sky and a whale"), (3, "blue whale")],
                                      "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, "blue whale"), (2, "night"), (3, "is the blue whale"), (4, " ")], "item_id long, text string")
    assert collected(decontaminate.benchmark_matches(documents, benchmark), "doc_id", "item_id", "n_item_shingles", "n_shared") == [
        (1, 1, 1, 1), (1, 2, 1, 1), (1, 3, 1, 1), (3, 1, 1, 1)]


def test_clean_rows_stay_when_a_row_with_their_id_holds_an_item(spark, tmp_path):
    rows = [(i, text) for i in (None, 1) for text in (prose(1, 60), prose(2, 60), None)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(str(tmp_path / "docs"))
    benchmark = spark.createDataFrame([(1, prose(1, 30))], "item_id long, text string")
    clean = decontaminate.without_benchmark(spark.read.parquet(str(tmp_path / "docs")), benchmark)
    assert collected(clean, "doc_id", "text") == sorted((r for r in rows if r[1] != prose(1, 60)), key=str)


def test_languages_of_held_out_documents(spark, tables_dir):
    documents = spark.read.parquet(os.path.join(tables_dir, "documents.parquet"))
    judged = language.document_languages(spark, tables_dir).where("held_out and lang_pred <> 'und'").join(
        documents.select("doc_id", "lang"), "doc_id").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*")).first()
    assert judged[0] > 0.98 and judged[1] > 100


def test_language_shares_of_a_mixed_text(spark):
    # Two made-up languages with letters of their own, and a text that is half of each.
    one, two = "bado kodu babo dokab " * 30, "simet temis mesit istem " * 30
    model = language.train(spark.createDataFrame([("aa", one), ("bb", two), (None, one), ("aa", None)], "lang string, text string"))
    texts = spark.createDataFrame([(1, one), (2, one + two), (3, None), (4, "12 ##"), (5, "")], "id long, text string")
    found = {r.id: r for r in language.identify(texts, model).collect()}
    assert found[1].lang_pred == "aa" and found[1].lang_shares == {"aa": 1.0}
    assert set(found[2].lang_shares) == {"aa", "bb"} and abs(found[2].score - 0.5) < 0.05
    assert all(found[i].lang_pred == "und" and found[i].score == 0 and found[i].lang_shares == {} for i in (3, 4, 5))


def plain_measures(text):
    text = text or ""
    words = WORD.findall(text)
    windows = collections.Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
    covered = {k for i in range(len(words) - 4) if windows[tuple(words[i:i + 5])] > 1 for k in range(i, i + 5)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(covered))


def test_measures_equal_plain_counts(spark, odd_documents):
    texts = ["a b c d e a b c d e", "x x x x x x x x", "l1 a\nl1 a\n\n \nl1 a ", "é#* ü|<\x0b b", "a b c d e f g a b c d e"]
    rows = [(i, t) for i, t in enumerate(texts)] + [(100 + i, r.text) for i, r in enumerate(odd_documents.collect())]
    found = quality_rules.measured(spark.createDataFrame(rows, "id long, text string"))
    assert collected(found, "id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words") == sorted(
        ((i, *plain_measures(t)) for i, t in rows), key=str)


def test_thresholds_follow_the_source(spark):
    clean, marked = prose(1, 40), " ".join(w + " |" for w in prose(2, 40).split())
    rows = [(i, clean, "en", "prose") for i in range(300)] + [(1000, marked, "en", "prose")]
    rows += [(2000 + i, marked, "en", "tables") for i in range(300)] + [(3000, clean, None, None), (3001, None, "en", "prose")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    kept = {r.doc_id for r in quality_rules.passing(documents).collect()}
    assert kept == {r[0] for r in rows} - {1000, 3001}


def test_byte_bpe_equals_the_reference_library_and_decodes(spark, odd_documents, tokenizer_dir):
    import base64

    import tiktoken

    path = os.path.join(tokenizer_dir, byte_bpe.MULTILINGUAL_RANKS)
    with open(path, "rb") as file:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
    encoding = tiktoken.Encoding("test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    texts = ["a  b \n c\n\n  d", "it's <|endoftext|>", " x  y", "日本語 текст 🙂", "\0 z", "   ", "a\t\tb "]
    rows = spark.createDataFrame([(t,) for t in texts], "text string").unionByName(odd_documents.select("text"))
    for row in byte_bpe.decode(byte_bpe.encode(rows, path), path).collect():
        assert row.token_ids == encoding.encode_ordinary(row.text or "")
        assert bytes(row.decoded) == (row.text or "").encode()


@pytest.mark.parametrize("length", [0, 1, 2047, 2048, 5000])
def test_coded_blocks_round_trip(length):
    random = np.random.default_rng(length)
    for ids in (random.zipf(1.3, length) % 50257, np.zeros(length, int), random.integers(0, 65535, length),
                np.tile(random.integers(0, 999, 50), 100)[:length]):
        stored = token_files.compress(ids)
        assert (token_files.decompress(*stored, length) == ids).all()


def test_a_damaged_block_is_noticed():
    frequencies, coded, sums = token_files.compress(np.arange(5000) % 321)
    coded[1] = bytes([coded[1][0] ^ 1]) + coded[1][1:]
    with pytest.raises(ValueError, match="block 1"):
        token_files.decompress(frequencies, coded, sums, 5000)


def test_words_of_an_arrow_column_give_the_ids_of_whole_texts(tokenizer_dir):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(tokenizer_dir, token_files.VOCABULARY))
    tokenizer.encode_special_tokens = True
    # Made-up texts of characters at which pieces may or may not end, white space outside ASCII among them.
    parts = [*"aé5٣,'- \n\r\0\x1c\x7f中»😀", "\x85", "\xa0", "\u2003", "\u3000", "'s", "  ", " the", "<|endoftext|>"]
    texts = ["".join(parts[(i * i * 7 + k * (i % 23 + 1) + k * k) % len(parts)] for k in range(i % 30)) for i in range(3000)]
    ids, offsets = WordEncoder(token_files.piece_encoder(tokenizer)).encode(pa.array([*texts, None]))
    want = [e.ids for e in tokenizer.encode_batch([*texts, ""], add_special_tokens=False)]
    assert [ids[a:b].tolist() for a, b in itertools.pairwise(offsets)] == want


def test_reading_token_files_does_not_shuffle_the_ids(spark, odd_documents, tokenizer_dir, tmp_path):
    token_files.write_token_files(odd_documents, str(tmp_path / "ids"), os.path.join(tokenizer_dir, token_files.VOCABULARY))
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    # Stands for a corpus that is too large to be broadcast.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        plan = token_files.read_token_files(spark, str(tmp_path / "ids"))._jdf.queryExecution().sparkPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert plan.splitlines()[1].strip(" +-").startswith("BroadcastHashJoin [part")


def test_new_words_reach_the_tokenizer_many_at_a_time(tokenizer_dir):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(tokenizer_dir, token_files.VOCABULARY))
    given = []

    class Counted:
        def __getattr__(self, name):
            def call(texts, **options):
                given.extend([texts] if isinstance(texts, str) else texts)
                return getattr(tokenizer, name)(texts, **options)

            return call if name.startswith("encode") else getattr(tokenizer, name)

    text = "".join(f"\nLine {i}, it's a {i}." for i in range(1000))
    encoder = WordEncoder(token_files.piece_encoder(Counted()))
    for _ in range(2):
        assert encoder.encode(pa.array([text]))[0].tolist() == tokenizer.encode(text).ids
    assert len(given) < 100


def test_token_files_round_trip(spark, odd_documents, tokenizer_dir, tmp_path):
    from tokenizers import Tokenizer

    path = os.path.join(tokenizer_dir, token_files.VOCABULARY)
    tokenizer = Tokenizer.from_file(path)
    token_files.write_token_files(odd_documents, str(tmp_path / "ids"), path)
    found = sorted(token_files.read_token_files(spark, str(tmp_path / "ids")).collect(), key=lambda r: r.start)
    rows = sorted(odd_documents.collect(), key=lambda r: (r.doc_id is not None, r.doc_id or 0, r.text or ""))
    start = 0
    for got, row in zip(found, rows, strict=True):
        want = [*tokenizer.encode(row.text or "", add_special_tokens=False).ids, 0]
        assert (got.doc_id, got.start, got.token_ids) == (row.doc_id, start, want)
        start += len(want)


def test_best_branch_of_a_reply_tree(spark):
    # A made-up thread: the root has two replies, one of which goes on.
    text = r"\<turn x>\</turn>"
    rows = [("t", "1", None, "user", "hi", 1.0), ("t", "2", "1", "assistant", text, 5.0), ("t", "3", "1", "assistant", "no", 2.0),
            ("t", "4", "2", "user", None, 0.0), ("t", "5", "4", "assistant", "so\n", 9.0), ("u", "6", "gone", None, "", None),
            ("v", "7", "8", "user", "circle", 1.0), ("v", "8", "7", "user", "circle", 1.0)]
    messages = spark.createDataFrame(rows, "tree string, node string, parent string, role string, text string, score double")
    done = chat.format_threads(messages).select("*", chat.read_turns(F.col("conversation")).alias("turns"),
                                                chat.loss_text(F.col("conversation"), F.col("loss_spans")).alias("loss"))
    found = {r.tree: r for r in done.collect()}
    assert set(found) == {"t", "u"}
    assert [tuple(t) for t in found["t"].turns] == [("user", "hi"), ("assistant", text), ("user", ""), ("assistant", "so\n")]
    assert found["t"].loss == text + "so\n" and [tuple(t) for t in found["u"].turns] == [("", "")]
    assert chat.format_threads(messages, branches=2).where("tree = 't'").count() == 2


def test_conversations_of_many_turns(spark):
    rows = [(1, i, "user" if i % 2 else "assistant", f"turn {i}") for i in range(150)] + [(None, None, None, None), (2, 0, "user", "x"), (2, 0, "user", "x")]
    found = {r.conv_id: r for r in chat.described_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()}
    want = "".join(f"{'user' if i % 2 else 'assistant'}\nturn {i}\n" for i in range(150))
    assert found[1].turns_sha256 == hashlib.sha256(want.encode()).hexdigest()
    assert (found[None].n_turns, found[2].n_turns) == (1, 2)


def test_backoff_scores_equal_plain_counts(spark, odd_documents):
    rows = [(r.doc_id, WORD.findall((r.text or "").translate(LOWER))) for r in odd_documents.collect()]
    pairs = collections.Counter(p for _, w in rows for p in zip([None, *w], w, strict=False))
    words = collections.Counter(x for _, w in rows for x in w)
    total = sum(words.values())
    words[None] = len(rows)
    score = lambda w: sum(math.log(pairs[p] / words[p[0]]) if pairs[p] > 1 else math.log(0.4 * words[p[1]] / total)
                          for p in zip([None, *w], w, strict=False))
    found = collected(language_model.backoff_scores(odd_documents), "doc_id", "n_words", F.round("log_score", 3))
    want = sorted(((i, len(w), score(w)) for i, w in rows), key=str)
    assert [r[:2] for r in found] == [r[:2] for r in want]
    assert [r[2] for r in found] == pytest.approx([r[2] for r in want], abs=0.01)


def test_quality_model_agrees_with_labels(spark, tables_dir):
    labels = spark.read.parquet(os.path.join(tables_dir, "labels.parquet"))
    found = quality_model.document_quality_scores(spark, tables_dir).join(labels, "doc_id")
    share = {r.quality: r.kept for r in found.groupBy(labels.quality).agg(F.avg(F.col("kept").cast("int")).alias("kept")).collect()}
    assert share[1] > 0.98 and share[0] < 0.2


def test_votes_on_odd_texts():
    assert (quality_model.votes(pa.array([None, "", " \n"])) == quality_model.BAD).all()


# A made-up page with every part that is not the article.
PAGE = """<!DOCTYPE html><html><head><title>t</title><style>p{}</style></head><body><header><h1>Site</h1></header>
<nav><ul><li><a href="/">Home</a></li></ul></nav><div class="cookie-notice">We use cookies</div>
<article><header><h1>Head &amp; line</h1></header><p>One  <b>bold</b>\n word.<p>Two<br><ul><li>item</ul>
<script>var x = "</p>";</script><form><input>Your mail</form><div class="ad">Buy</div><section id="comments"><p>First!</p></section></article>
<aside>Side</aside><footer>&copy; us</footer></body></html>"""


def test_main_text_of_pages(spark):
    text = "Head & line\nOne bold word.\nTwo\nitem"
    plain = "<body><div class=menu>Menu</div><div class=story><p>Only text {}</div><div class=footer>End</div>"
    rows = [(1, "http://a.example/1", PAGE), (2, "http://a.example/2", PAGE[:PAGE.index("<script>")]), (3, None, None), (4, "x", "")]
    rows += [(10 + i, f"http://b.example/{i}", plain.format(i)) for i in range(5)]
    found = {r.page_id: r.text for r in page_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == {1: text, 2: text, 3: "", 4: "", **{10 + i: f"Only text {i}" for i in range(5)}}


def test_stories_outside_article_elements_and_menus_without_a_name(spark):
    # Made-up pages: the story is in a plain element, beside teasers or an empty main element.
    menu, story = "<body><div class=top><p>Home<p>About us</div>", "<div class=text><p>Story {0} begins here.<p>It goes on and ends {0}.</div>"
    cards = "<article class=card><p>More {0}</article>"
    rows = [(i, f"http://c.example/{i}", (menu + story + cards * (i % 2)).format(i)) for i in range(8)]
    rows += [(20 + i, f"http://d.example/{i}", (menu + "<main></main>" * (i % 2) + story).format(20 + i)) for i in range(8)]
    # Copies of one page do not make its text part of a template.
    rows += [(40 + i, "http://e.example/", (menu + story).format(40)) for i in range(5)]
    found = {r.page_id: r.text for r in page_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    for i, text in found.items():
        k = min(i, 40)
        assert f"Story {k} begins here.\nIt goes on and ends {k}." in text
        assert ("About us" in text) == (i >= 40)


def test_articles_keep_their_text_whatever_their_markup(spark):
    # Made-up pages: shared headings, misleading class names, and a sign inside an attribute.
    recipe = '<body class="home has-sidebar"><nav>Menu</nav><article class="post legal"><h1>Dish {0}</h1><h2>Ingredients</h2><p>Salt and {0} eggs.<h2>Method</h2><p>Stir {0} times.</article></body>'
    rows = [(i, f"http://f.example/{i}", recipe.format(i)) for i in range(12)]
    wrapped = '<div class="page with-sidebar"><div class=ad>Buy</div><div><p>A long story about the sea and its ships {0}.<p>It ends.</div></div>'
    rows += [(20 + i, f"http://g.example/{i}", wrapped.format(i)) for i in range(12)]
    rows += [(40, "http://h.example/1", '<article><p>See <a title="a > b" href="x">link text</a> here.</article>'), (41, "http://i.example/", '<p title="open>Still text.</p>')]
    found = {r.page_id: r.text for r in page_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == {**{i: f"Dish {i}\nIngredients\nSalt and {i} eggs.\nMethod\nStir {i} times." for i in range(12)},
                     **{20 + i: f"A long story about the sea and its ships {i}.\nIt ends." for i in range(12)}, 40: "See link text here.", 41: "Still text."}


def test_empty_tables(spark, odd_documents, tokenizer_dir, tmp_path):
    none = odd_documents.where("false")
    path = os.path.join(tokenizer_dir, token_files.VOCABULARY)
    ranks = os.path.join(tokenizer_dir, byte_bpe.MULTILINGUAL_RANKS)
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    token_files.write_token_files(none, str(tmp_path / "none"), path)
    for result in (jaccard_join.near_duplicates(none), decontaminate.benchmark_matches(none, none, item_column="doc_id"),
                   language.identify(none, language.train(none)), quality_rules.passing(none), language_model.backoff_scores(none),
                   quality_model.score(none, quality_model.train(none)), page_text.extract_main_text(pages),
                   chat.described_conversations(turns), byte_bpe.decode(byte_bpe.encode(none, ranks), ranks),
                   token_files.read_token_files(spark, str(tmp_path / "none"))):
        assert result.count() == 0
