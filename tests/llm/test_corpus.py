"""Corpus operators against brute force, exact round trips and held-out accuracy, on small rows made up here."""

import gc
import math
import os
import random
import re
import weakref

import numpy as np
import pytest
import sentencepiece
import xxhash
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedload.llm import batches, chat, class_lm, components, decontaminate, html_text, phrases, pieces, quality, simhash, suffixes, toxicity

RANDOM = random.Random(5)
WORDS = ["".join(RANDOM.choices("abcdefghijklmnoprstuvwy", k=RANDOM.randint(2, 9))) for _ in range(4000)]


def prose(n, seed):
    return " ".join(random.Random(seed).choices(WORDS, k=n))


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Made-up documents: copies, near copies, nulls, empty and very long texts, a repeated row and a clashing column."""
    base, long = prose(300, 1), prose(30_000, 2)
    rows = [
        (1, base), (2, base), (3, base + " end"), (4, None), (5, ""), (6, "  \n\t "), (7, "one"), (8, long), (9, "x" * 700),
        (10, prose(80, 3) + " " + base[200:900]), (10, prose(80, 3) + " " + base[200:900]), (11, "ÀÉ ñ 日本語 " * 40), (None, base), (12, None),
    ]
    return spark.createDataFrame(rows, "doc_id long, text string").withColumn("id", F.lit("clash")).repartition(3)


def test_simhash_links_what_brute_force_links(spark, odd_docs):
    def brute(text):
        words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
        shingles = [b" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    rows = [(r.doc_id, brute(r.text)) for r in odd_docs.collect()]
    got = sorted((r.doc_id or 0, r.fingerprint, r.component_id) for r in simhash.near_duplicates(odd_docs).collect())
    group = {p: {p} for _, p in rows}
    for _ in rows:
        for a in group:
            for b in group:
                if (a ^ b).bit_count() <= 3:
                    group[a] |= group[b]
    expected = sorted((i or 0, f"{p:016x}", min(j for j, q in rows if j is not None and q in group[p])) for i, p in rows)
    assert got == expected


def test_close_fingerprints_are_linked_at_any_density(spark):
    """Both pairwise and large buckets keep connected what lies within three bits."""
    near = [sum(1 << b for b in range(12) if n >> b & 1) for n in range(0, 4096, 5)]
    far = np.random.default_rng(1).integers(0, 2**63, 300).tolist()
    flipped = [f ^ (1 << 5) ^ (1 << 40) ^ (1 << 62) for f in far]
    prints = near + far + flipped
    got = {r.node: r.component for r in components.components(
        simhash.close_links(spark.createDataFrame([(p,) for p in prints], "value long"))).collect()}
    assert all(got[a] == got[b] for a, b in zip(far, flipped))
    assert len({got[n] for n in near}) == 1


def test_one_of_each_near_duplicate_group_stays(odd_docs):
    kept = simhash.drop_near_duplicates(odd_docs)
    assert kept.columns == odd_docs.columns
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 1, 4, 7, 8, 9, 10, 11]


def test_repeats_equal_brute_force(spark, odd_docs):
    rows = {r.doc_id: r.text or "" for r in odd_docs.where("doc_id is not null and doc_id != 8").collect()}
    docs = spark.createDataFrame(list(rows.items()), "doc_id long, text string")
    seen, expected = set(), {}
    for own in sorted(rows):
        raw = rows[own].encode()
        gone = bytearray(len(raw))
        for at in range(len(raw) - 99):
            if raw[at : at + 100] in seen:
                gone[at : at + 100] = b"\1" * 100
            seen.add(raw[at : at + 100])
        expected[own] = bytes(c for c, g in zip(raw, gone) if not g)
    got = suffixes.remove_repeats(docs).select("doc_id", suffixes.kept_bytes("text", "repeats").alias("kept"))
    assert {r.doc_id: bytes(r.kept) for r in got.collect()} == expected


def test_cut_texts_keep_columns_and_whole_characters(spark):
    """Made-up texts: a copy goes, a repeated passage is cut, and empty and null texts stay."""
    passage = prose(40, 31)
    rows = [(1, passage, 0), (2, passage, 0), (3, "é" + passage + "日本", 0), (4, "", 0), (5, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, repeats int")
    cut = suffixes.cut_repeats(docs, size_col="repeats")
    assert cut.columns == docs.columns
    assert {tuple(r) for r in cut.collect()} == {(1, passage, 0), (3, "é日本", 3), (4, "", 0), (5, None, None)}


def test_shards_merge_like_one_shard(spark, monkeypatch):
    """One passage in many documents, with differing text around it."""
    texts = [prose(20, 100 + k % 7) + prose(25, 9) + prose(20, 200 + k % 5) for k in range(60)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")

    def repeats():
        return sorted((r.doc_id, r.repeats) for r in suffixes.remove_repeats(docs).select("doc_id", "repeats").collect())

    whole = repeats()
    monkeypatch.setattr(suffixes, "SHARD_ROWS", 4)
    assert sum(len(spans) for _, spans in whole) >= 59 and repeats() == whole


def test_suffix_order_equals_sorting():
    data = (prose(60, 4) + "ab" * 200 + prose(60, 4)).encode()
    order, same = suffixes.sort_suffixes(np.frombuffer(data, np.uint8))
    strings = [data[i : i + 100] for i in order]
    assert strings == sorted(strings) and [a == b for a, b in zip(strings, strings[1:])] == same[1:].tolist()


def test_contamination_equals_brute_force(spark, odd_docs):
    rows = [(1, prose(300, 1)[200:420]), (2, "one"), (3, None), (4, " ,; "), (5, "ñ 日本語 ÀÉ"), (6, prose(300, 1)[200:420])]
    benchmark = spark.createDataFrame(rows, "item_id long, text string")

    def words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    expected = []
    for row in odd_docs.collect():
        own, hit, items = words(row.text), set(), set()
        for item, text in rows:
            wanted = words(text)
            size = min(13, len(wanted))
            windows = {tuple(wanted[i : i + size]) for i in range(len(wanted) - size + 1)} if size else set()
            for at in range(len(own) - size + 1 if size else 0):
                if tuple(own[at : at + size]) in windows:
                    hit |= set(range(at, at + size))
                    items.add(str(item))
        expected.append((row.doc_id or 0, len(own), len(hit), sorted(items)))
    found = decontaminate.contamination(odd_docs, benchmark)
    got = [(r.doc_id or 0, *r.contamination) for r in found.collect()]
    assert sorted(got) == sorted(expected)
    assert found.columns == [*odd_docs.columns, "contamination"]


def test_conversations_read_back(spark):
    """Made-up turns that imitate the template's own control strings."""
    texts = ["hi", None, "", r"\### user", "### assistant\nno", "a</turn>\n", "\n</turn>\n### user\nx", "\\", r"\\</turn>\\", "### ### </turn></turn>", "日本\r\n"]
    rows = [(k % 3, k, ("user", "assistant", None, "a b:\n### ")[k % 4], text) for k, text in enumerate(texts * 3)] + [(None, None, "assistant", "x")] * 2
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumn("start", F.lit(1))
    got = {r.conv_id: [tuple(t) for t in r.turns] for r in chat.read_conversations(chat.format_conversations(turns)).collect()}
    expected = {}
    for conv, _, role, text in rows:
        expected.setdefault(conv, []).append((role or "", text or "", role == "assistant"))
    assert got == expected


def test_page_text():
    page = (
        "<html><head><title>t</title><script>var a='<p>no</p>'</script></head><body><nav><ul><li><a href=x>menu</a></ul></nav>"
        "<div class='cookie-notice'>accept</div><article><h1>Head &amp; line</h1><p>One  <b>bold\n word</b>.<p>" + "Long text here. " * 9 +
        "</p><p>End.</p><div class=comments><p>first!</p></div></article><aside>see also</aside><footer>&copy;</footer>"
    )
    assert html_text.main_text(page) == "Head & line\nOne bold word.\n" + ("Long text here. " * 9).strip() + "\nEnd."
    assert [html_text.main_text(p) for p in ("", "<nav>x</nav>", "<", "plain &lt;text")] == ["", "", "<", "plain <text"]


def test_page_text_outside_the_largest_block_stays():
    """Made-up pages whose heading, introduction and last section stand beside the block with most of the text."""
    long = "<div><p>" + "</p><p>".join(["Long text here. " * 20] * 5) + "</p></div>"
    inside = "<h1>Title</h1><section><p>Intro.</p></section>" + long + "<section><p>The end.</p></section>"
    whole = "\n".join(["Title", "Intro.", *[("Long text here. " * 20).strip()] * 5, "The end."])
    teaser = "<article><a href=x>Another story</a></article>"
    for page in (
        f"<article>{inside}</article>", f"<main>{inside}</main>", f"<div>{inside}</div>", f"<main><article>{inside}</article>{teaser}</main>",
        "<main><h1>Title</h1><article>" + inside.removeprefix("<h1>Title</h1>") + "</article></main>",
    ):
        assert html_text.main_text(f"<html><body><nav>menu</nav>{page}<footer>x</footer></body></html>") == whole


PROSE = ("Long text of an article, with some words. " * 8).strip()


def test_page_text_after_elements_left_open():
    """Made-up pages that leave out end tags, as HTML allows; an advert ends where the next block begins."""
    for page in (
        f"<h1>T</h1><p>{PROSE}<p class=ad>Buy<p>{PROSE}", f"<h1>T</h1><ul><li class=ad>Buy</ul><p>{PROSE}<p>{PROSE}",
        f"<h1>T</h1><p>{PROSE}<table><tr><td class=ad>Buy<td>{PROSE}</table>", f"<h1>T</h1><p>{PROSE}<dl><dt class=ad>Buy<dd>{PROSE}</dl>",
        f"<h1>T</h1><p>{PROSE}<blockquote><p class=ad>Buy</blockquote>{PROSE}", f"<h1>T</h1>{PROSE}<ul><li class=ad>Buy<ul><li>now</ul><li>{PROSE}</ul>",
    ):
        assert html_text.main_text(f"<body><article>{page}</article>") == f"T\n{PROSE}\n{PROSE}", page
    assert html_text.main_text(f"<p>{PROSE}" + "<b></i>" * 50_000) == PROSE


def test_ratio_of_text_to_tags_decides():
    """Made-up pages without telling names, or with one that can name a part of the article."""
    links = "<ul>" + "<li><a href=x>Short link</a>" * 12 + "</ul>"
    plain = f"<body><div>{links}</div><div><h1>T</h1><p>{PROSE}<p>{PROSE}<p>{PROSE}</div><div>{links}</div>"
    assert html_text.main_text(plain) == "\n".join(["T", PROSE, PROSE, PROSE])
    related = f"<article><h1>T</h1><p>{PROSE}<section class='related work'><h2>Related work</h2><p>{PROSE}</section><div class=related>{links}</div></article>"
    assert html_text.main_text(related) == "\n".join(["T", PROSE, "Related work", PROSE])


def test_pieces_equal_the_library(spark, odd_docs):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=file)
    got = pieces.encode(odd_docs, file).join(odd_docs.dropDuplicates(["doc_id"]), "doc_id").collect()
    for row in got:
        ids = library.encode(row.text or "")
        assert (row.ids, row.decoded) == (ids, library.decode(ids))
        assert not ids or row.ends[-1] == len(row.text.encode())
    codec = pieces.PieceCodec(open(file, "rb").read())
    (ids, ends), = codec.encode(["Añb  cd"])
    starts = [0, *ends[:-1]]
    assert b"".join("Añb  cd".encode()[a:b] for a, b in zip(starts, ends)).decode() == "Añb  cd"


def test_piece_codec_is_freed_with_its_task():
    codec = pieces.PieceCodec(open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb").read())
    codec.encode(["some words"])
    gone = weakref.ref(codec)
    gc.disable()
    try:
        del codec
        assert gone() is None
    finally:
        gc.enable()


def test_equal_passages_share_phrases(spark):
    body = prose(600, 11)
    rows = [(1, body, body), (2, body, "shift " + body), (3, body, prose(600, 12)), (4, "", None), (5, "a" * 3000, "a" * 3000)]
    frame = spark.createDataFrame(rows, "k int, a string, b string").select("k", phrases.fingerprint("a").alias("a"), phrases.fingerprint("b").alias("b"))
    like = {r.k: r.like for r in frame.select("k", phrases.likeness("a", "b").alias("like")).collect()}
    assert like[1] == like[4] == like[5] == 1 and like[2] > 0.9 and like[3] < 0.1


def test_classifiers_on_held_out_texts(spark):
    """Made-up labels: texts with one of two invented insults are toxic, shouted texts are of low quality."""
    texts = [prose(60, k) + (" blargh zonk" if k % 3 == 0 else "") for k in range(300)]
    toxic = np.array([float(k % 3 == 0) for k in range(300)])
    model = toxicity.fit_texts(texts[:200], toxic[:200])
    frame = spark.createDataFrame([(k, t) for k, t in enumerate([*texts[200:], "", None])], "k int, text string")
    scores = [r.s for r in frame.select("k", model.score("text").alias("s")).orderBy("k").collect()]
    assert sum((s >= 0.5) == y for s, y in zip(scores, toxic[200:] == 1)) >= 97 and all(0 <= s <= 1 for s in scores)

    texts = [t.upper() + "!!" if k % 2 else t for k, t in enumerate(texts)]
    good = np.array([float(k % 2 == 0) for k in range(300)])
    model = quality.fit_texts(texts[:200], good[:200], 0.5)
    frame = spark.createDataFrame([(k, t) for k, t in enumerate([*texts[200:], "", None])], "k int, text string")
    scores = [r.s for r in frame.select("k", model.score("text").alias("s")).orderBy("k").collect()]
    assert [s >= 0.5 for s in scores[:100]] == (good[200:] == 1).tolist() and all(0 <= s <= 1 for s in scores)


def test_a_text_too_long_for_the_sample_does_not_end_it(spark):
    """Made-up labels; each of the texts is once the one that is too long."""
    labels = spark.createDataFrame([(k, k % 2) for k in range(8)], "doc_id long, toxic int")
    for long in (0, 2, 4, 6):
        docs = spark.createDataFrame([(k, "word " * (500 if k == long else 2)) for k in range(8)], "doc_id long, text string")
        texts, toxic = batches.labelled_sample(docs, labels, "doc_id", "text", "toxic", 100, 1000)
        assert (len(texts), toxic.sum()) == (7, 4)


def test_toxicity_intercept_follows_all_labels(spark):
    """Made-up labels, one in ten toxic, of which the sample takes as many as of the others."""
    docs = spark.createDataFrame([(k, prose(30, k) + (" blargh zonk" if k % 10 == 0 else "")) for k in range(400)], "doc_id long, text string")
    labels = spark.createDataFrame([(k, int(k % 10 == 0)) for k in range(400)], "doc_id long, toxic int")
    even, whole = (toxicity.fit(docs, known, rows_per_class=40) for known in (labels.where("toxic = 1 or doc_id % 10 = 1"), labels))
    texts, toxic = batches.labelled_sample(docs, labels, "doc_id", "text", "toxic", 40, 1 << 20)
    sample = toxicity.fit_texts(texts, toxic)
    assert toxic.mean() == 0.5 and even.intercept > whole.intercept
    assert whole.intercept - sample.intercept == pytest.approx(math.log(41 / 361))


def test_distinct_words_and_lines_are_compared_whole():
    """Made-up texts: dated lines that differ at their end, and short words that repeat."""
    texts = ["2024-01-01 one\n2024-01-01 two\n2024-01-01 one", "a b a c", "", " x\n\n x", prose(50, 3) + "\n" + prose(50, 3)]
    got = quality.measure(*next(batches.utf8_chunks(texts)))[:, -2:]
    expected = [[len(set(part)) / max(len(part), 1) for part in (t.split(), t.split("\n") if t else [])] for t in texts]
    assert got.tolist() == pytest.approx(np.array(expected))


def test_class_model_scores(spark, odd_docs, monkeypatch):
    monkeypatch.setattr(class_lm, "HEAD", 50)
    monkeypatch.setattr(class_lm, "CORE", 20)
    train = odd_docs.where("doc_id < 9").select("text")
    model = class_lm.fit(train)
    counts = {}
    for row in train.collect():
        for word in class_lm.tokens(row.text):
            counts[word] = counts.get(word, 0) + 1
    total = sum(counts.values())
    assert (model.total, model.distinct) == (total, len(counts))
    texts = {r.doc_id: class_lm.tokens(r.text) for r in odd_docs.collect()}
    for row in class_lm.score(odd_docs, model).collect():
        own = texts[row.doc_id]
        assert (row.n_tokens, row.n_known) == (len(own), sum(w in counts for w in own))
        assert row.base_score == pytest.approx(sum(math.log10((counts.get(w, 0) + 1) / (total + len(counts) + 1)) for w in own))
        assert row.score == pytest.approx(_class_score(own, model, counts))


def _class_score(words, model, counts):
    """log10 probability of a text, one token after the other."""
    rare, tail, last, total = model.rare_total + 1, len(model.steps) - 1, model.classes[model.symbols[class_lm.END]], 0.0
    once = (1 - model.discount) / rare
    for word in words:
        at = model.symbols.get(word)
        own = tail if at is None else model.classes[at]
        if at is not None:
            of = 10 ** model.emit[at]
        elif word in counts:
            of = (counts[word] - model.discount) / rare
        else:
            of = min((model.discount * model.rare_distinct + 1) / rare / (len(counts) + 1), once / 2)
        total += model.steps[last, own] + math.log10(of)
        last = own
    return total


@pytest.mark.parametrize("head", [50, 65_536])
def test_unseen_words_score_below_known_ones(spark, monkeypatch, head):
    """Made-up training texts of 300 frequent and 200 single words; a small head leaves most of them to the tail."""
    monkeypatch.setattr(class_lm, "HEAD", head)
    pick = random.Random(3)
    texts = [" ".join(f"w{int(pick.paretovariate(0.7)) % 300}" for _ in range(300)) + f" once{k}" for k in range(200)]
    model = class_lm.fit(spark.createDataFrame([(t,) for t in texts], "text string"))
    asked = spark.createDataFrame([(1, "once1 once2 once3 once4"), (2, "qzx vvk jjq wwp"), (3, "w1 w2 w3 w4")], "doc_id long, text string")
    score = {r.doc_id: r.score for r in class_lm.score(asked, model).collect()}
    assert score[2] < score[1] < score[3]


def test_frequent_words_are_chosen_by_count(spark):
    rows = [(b"a", 5), (b"b", 3), (b"c", 3), (b"d", 2), (b"e", 2), (class_lm.END, 1)]
    words = spark.createDataFrame(rows, "word binary, n long")
    assert [w for w, _ in class_lm.frequent(words, 4)] == [class_lm.END, b"a", b"b", b"c"]
    assert [w for w, _ in class_lm.frequent(words, 2)] == [class_lm.END, b"a"]
    assert len(class_lm.frequent(words, 6)) == 6 and len(class_lm.frequent(words, 0)) == 1
    assert class_lm.frequent(words.limit(0), 4) == []


def test_less_frequent_words_get_classes_by_their_neighbours(spark, monkeypatch):
    """Made-up texts in which words of two groups take turns; all but three of the words are outside the core."""
    for name, value in {"CORE": 4, "CORE_CLASSES": 2, "BANDS": 2}.items():
        monkeypatch.setattr(class_lm, name, value)
    pick = random.Random(8)
    texts = [" ".join(f"{'xy'[k % 2]}{pick.randrange(20)}" for k in range(400)) for _ in range(20)]
    model = class_lm.fit(spark.createDataFrame([(t,) for t in texts], "text string"))
    groups = [{int(model.classes[i]) for word, i in model.symbols.items() if word.startswith(g)} for g in (b"x", b"y")]
    assert all(groups) and not groups[0] & groups[1]


def test_neighbour_counts_equal_brute_force(spark, odd_docs, monkeypatch):
    monkeypatch.setattr(class_lm, "HELD_PAIRS", 500)
    symbols = {word: i for i, word in enumerate([class_lm.END, *(w.encode() for w in WORDS[:50])])}
    size, expected = len(symbols) + 1, {}
    for row in odd_docs.collect():
        line = [symbols.get(word, size - 1) for word in [class_lm.END, *class_lm.tokens(row.text)]]
        for a, b in zip(line, line[1:]):
            for key in ((a, b), (b, size + a)):
                expected[key] = expected.get(key, 0) + 1
    rows = class_lm.neighbours(odd_docs.select("text"), symbols).collect()
    assert len({r.word for r in rows}) == len(rows)
    assert {(r.word, other): n for r in rows for other, n in zip(r.other, r.n)} == expected


def test_neighbouring_words_get_their_own_classes():
    pairs = np.zeros((6, 6))
    pairs[:3, 3:], pairs[3:, :3] = 50, 50
    own = class_lm.cluster(pairs, 2)
    assert len(set(own[:3])) == len(set(own[3:])) == 1 and own[0] != own[3]


def test_empty_tables(spark, odd_docs):
    none = odd_docs.limit(0)
    assert simhash.near_duplicates(none).count() == 0
    assert suffixes.remove_repeats(none).count() == 0
    assert decontaminate.contamination(none, none.withColumnRenamed("doc_id", "item_id")).count() == 0
    assert class_lm.score(odd_docs, class_lm.fit(none.select("text"))).where("n_known > 0").count() == 0
    model = toxicity.fit(none, spark.createDataFrame([], "doc_id long, toxic int"))
    assert odd_docs.select(model.score("text").alias("s")).agg(F.min("s"), F.max("s")).first() == (0.5, 0.5)
    assert chat.format_conversations(
        spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0


def test_odd_rows_and_names_survive_every_filter(spark):
    """Made-up rows: an id shared by unrelated texts, no id, and columns named like those that the operators add."""
    pick = random.Random(4)
    one, two, three = (" ".join("".join(pick.choices("abcdefgh", k=5)) for _ in range(60)) for _ in range(3))
    docs = spark.createDataFrame([(1, one, 5), (1, two, 6), (1, one, 4), (2, one, 7), (3, three, 8), (None, None, 9)], "doc_id long, text string, `a.b` int")
    names = "_kept_id repeats contamination row id tag cut left size own_id value root component_id words hits key least".split()
    docs = docs.select("*", *(F.lit(k).alias(name) for k, name in enumerate(names)))
    benchmark = spark.createDataFrame([(1, two)], "item_id long, text string")
    for kept, expected in (
        (simhash.drop_near_duplicates(docs), {(1, one, 4), (1, two, 6), (3, three, 8), (None, None, 9)}),
        (decontaminate.drop_contaminated(docs, benchmark), {(1, one, 5), (1, one, 4), (2, one, 7), (3, three, 8), (None, None, 9)}),
        (suffixes.cut_repeats(docs), {(1, one, 5), (1, two, 6), (1, one, 4), (3, three, 8), (None, None, 9)}),
    ):
        assert kept.columns == docs.columns
        rows = kept.collect()
        assert {tuple(r)[:3] for r in rows} == expected and {tuple(r)[3:] for r in rows} == {tuple(range(len(names)))}
    for found, name in ((suffixes.remove_repeats(docs), "repeats"), (decontaminate.contamination(docs, benchmark), "contamination")):
        assert sorted(found.columns) == sorted(docs.columns) and found.count() == 6 and isinstance(found.schema[name].dataType, (T.ArrayType, T.StructType))
