"""Text operators against plain Python versions, over small rows made up for the tests."""

import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece

from rivulet.llm import (
    exact_copies,
    html_text,
    mixing,
    near_duplicates,
    personal_data,
    pieces,
    quality,
    sharding,
    token_counts,
    toxicity,
)
from rivulet.session import checkpoint_root, local_session

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def spark():
    session = local_session(8, "rivulet-tests")
    checkpoint_root(session)
    return session


def made_up_texts() -> list[str | None]:
    draw = random.Random(3)
    words = ["the", "of", "and", *("".join(draw.choices("abdeiklmnorst", k=6)) for _ in range(300))]
    texts: list[str | None] = [None, "", " \n\t", "one", "One", "a b c d", "日本語 🎉 é", "x" * 30_000, "again and again " * 4000]
    for _ in range(12):
        base = draw.choices(words, k=draw.choice([6, 60, 300]))
        texts += [" ".join(base)] * draw.choice([1, 3])
        for _ in range(3):
            edited = list(base)
            edited[draw.randrange(len(edited))] = "edited"
            texts.append(" ".join(edited).upper() + "\n" + " ".join(base[:9]))
    return texts


TEXTS = made_up_texts()


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Tables with nulls, repeated rows and a column whose name operators use themselves."""
    path = tmp_path_factory.mktemp("texts")
    rows = [(i, t, ["a", "b", None][i % 3], "extra") for i, t in enumerate(TEXTS)]
    schema = "doc_id long, text string, source string, quality string"
    spark.createDataFrame(rows, schema).write.parquet(str(path / "documents.parquet"))
    spark.createDataFrame([], schema).write.parquet(str(path / "none" / "documents.parquet"))
    spark.createDataFrame([], "page_id long, url string, html string").write.parquet(str(path / "none" / "pages.parquet"))
    for part in (path, path / "none"):
        spark.createDataFrame([(9, 1), (10, 0)], "doc_id long, toxic int").write.parquet(str(part / "labels.parquet"))
    return str(path)


def test_quality_counts(spark, folder):
    for row in quality.document_quality(spark, folder).collect():
        text = TEXTS[row.doc_id] or ""
        words = WORD.findall(text)
        windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
        seen = Counter(windows)
        covered = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(8)}
        lines = [line for line in text.split("\n") if WORD.search(line)]
        assert row[1:6] == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
                            len(lines) - len(set(lines)), len(covered))
        assert row.base_failed == (len(words) < 20 or 100 * len(covered) > 30 * len(words))


def test_stop_words_judge_only_languages_with_a_list(spark, tmp_path):
    # a text made up for the test
    text = ("Утром старый рыбак вышел к реке и увидел, что лёд уже растаял. Он долго стоял на берегу, "
            "слушал птиц и думал о том, как быстро прошла эта длинная зима.")
    languages = ["ru", "RU-ru", "en", "en-US", "", None]
    docs = spark.createDataFrame([(i, text, lang) for i, lang in enumerate(languages)], "doc_id long, text string, lang string")
    kept = quality.keep_good(spark, docs)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [0, 1]
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    assert sorted(r.doc_id for r in quality.document_quality(spark, str(tmp_path)).collect() if r.kept) == [0, 1]


def test_near_duplicate_classes(spark, folder):
    sets = []
    for text in TEXTS:
        words = WORD.findall((text or "").lower())
        sets.append({tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    root = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 75 * len(a | b):
                root = [min(root[i], root[j]) if r in (root[i], root[j]) else r for r in root]
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates.document_classes(spark, folder).collect()}
    assert got == {i: (len(s), root[i]) for i, s in enumerate(sets)}


def test_exact_copies(spark, folder):
    groups = defaultdict(list)
    for i, text in enumerate(TEXTS):
        groups[text or ""].append(i)
    got = {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in exact_copies.document_copies(spark, folder).collect()}
    assert got == {i: (max(g), len(g), i == max(g)) for g in groups.values() for i in g}


def test_frequent_text_is_cut_and_merged(spark):
    docs = spark.createDataFrame([(i, "same" if i % 3 else f"text {i}") for i in range(900)], "doc_id long, text string")
    kept = exact_copies.keep_one_copy(spark, docs)
    assert kept.columns == docs.columns and kept.count() == 301
    assert kept.where("text = 'same'").first().doc_id == 899


def test_personal_data_spans(spark):
    # addresses and numbers made up for the test
    texts = {"a@b.c_x@d.com": "email:0:5,email:5:13", "é 1.2.3.4 256.1.1.1": "ip:2:9",
             "4111-1111-1111-1111 or 4111-1111-1111-1112": "card:0:19", "+1 (714) 555-9345": "phone:0:17",
             "DE89370400440532013000 DE89370400440532013001": "iban:0:22", "call 714 555-9345": "national_phone:5:17",
             "714 555-9345": "", "": ""}
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = personal_data.find_personal_data(docs).select("text", personal_data.written("spans")).collect()
    assert {r[0]: r[1] for r in got} == texts


def test_mix_meets_targets(spark, folder):
    rows = mixing.document_mix(spark, folder).collect()
    taken = defaultdict(int)
    for row in rows:
        assert row.taken <= 3 * row["size"] and (row.taken == 0 or row.taken % row["size"] == 0)
        taken[row.target] += row.taken
    assert len(rows) == len(TEXTS) and all(abs(target - words) <= 1 for target, words in taken.items())
    lengths, counts = np.array([3, 7, 50]), np.array([4, 3, 9])
    assert int((mixing.fill_budget(lengths, counts, 133) * lengths).sum()) == 133


def test_targets_of_tied_sources_add_up(spark):
    for sizes in ([100] * 6, [100, 101, 102, 103, 104, 105], [100, 40, 20] * 2, [7], [0, 0, 5], [9, 0, 0, 9, 0, 0]):
        rows = [(f"s{i}", size) for i, size in enumerate(sizes)]
        targets = mixing.source_targets(spark.createDataFrame(rows, "source string, source_size long")).collect()
        assert sum(r.target for r in targets) == pytest.approx(sum(sizes)), sizes
        assert all(r.target <= 3 * r.source_size for r in targets)


def test_pieces_equal_the_library(spark, folder):
    path = os.path.join(os.environ["TOKENIZER_DIR"], pieces.MODEL)
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    for row in pieces.document_pieces(spark, folder).collect():
        assert row.token_ids == library.encode(TEXTS[row.doc_id] or "") and row.round_trip


def test_pieces_of_mixed_characters_equal_the_library():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], pieces.MODEL), "rb") as file:
        model = file.read()
    draw = random.Random(4)
    texts = ["".join(draw.choices("abthein,.01² \t\n▁éß日🎉", k=draw.randrange(300))) for _ in range(500)]
    ids = pieces.PieceEncoder(model).encode(texts)
    assert ids.to_pylist() == sentencepiece.SentencePieceProcessor(model_proto=model).encode(texts)
    assert pieces.PieceEncoder(model).decode(ids) == [text.replace("▁", " ") for text in texts]


def test_line_tokens_add_up(spark, folder):
    for row in token_counts.document_token_counts(spark, folder).collect():
        assert sum(row.line_tokens) == row.n_tokens and len(row.line_tokens) == (TEXTS[row.doc_id] or "").count("\n") + 1


def test_toxicity_finds_misspelt_words():
    draw = random.Random(5)
    plain = [" ".join("".join(draw.choices("aeinrst", k=5)) for _ in range(40)) for _ in range(300)]
    toxic = np.array([i % 4 == 0 for i in range(300)], int)
    model = toxicity.train([t + " worthless" * int(y) for t, y in zip(plain, toxic, strict=True)], toxic)
    assert model.score(plain[1] + " worthlesss") > 0.5 > model.score(plain[1])
    assert 0 <= model.score(None) <= 1


def test_page_text(spark):
    page = ("<body><nav>menu</nav><div class=post-7><h2>T &amp; U</h2><p>one\n <b>two<p>three<div class='ad'>buy</div></div>"
            "<script>var a='<p>x</p>'</script><section id=comments>first!</section><footer>end</footer>")
    pages = spark.createDataFrame([(1, "http://h.org/1", page), (2, None, None)], "page_id long, url string, html string")
    got = {r.page_id: (r.text, r.n_chars) for r in html_text.extract_text(spark, pages).collect()}
    assert got == {1: ("T & U one two three", 19), 2: ("", 0)}


def page_text(page: str) -> str:
    return html_text.article_text(page, None)


def test_layout_names_and_forms_keep_their_article():
    # pages made up for the test
    article = "<article><p>The whole story.</p></article><div class=sidebar>Other things to read on this site</div>"
    for around in ("div class='layout has-sidebar'", "div class=sidebar-layout", "form id=aspnetForm", "div class=no-comments"):
        assert page_text(f"<body><{around}>{article}</{around.split()[0]}></body>") == "The whole story.", around
        plain = f"<body><{around}><p>A story in a plain box.</p></{around.split()[0]}><p>End.</p></body>"
        assert "A story in a plain box." in page_text(plain), around
    long_asides = "<div id=comments><article class=comment>A long reply to it</article></div><div class=ad>Buy this and that</div>"
    for name in ("article", "div class=post"):
        assert page_text(f"<body><{name}>Short.</{name.split()[0]}>{long_asides}</body>") == "Short."
    assert page_text("<article><p>Short news.</p><div class=ad>Buy this and that now</div></article>") == "Short news."


def test_all_parts_of_an_article_stay():
    # pages made up for the test
    story = "<p>" + "The story goes on. " * 9 + "</p>"
    menu = "<ul><li><a href=/>Home</a> | <li><a href=/b>Blog</a></ul>"
    for page in (f"<h1>Head</h1><p>Lead.</p><div class=text>{story}</div><p>End.</p>",
                 f"<div class=intro><h1>Head</h1>Lead.</div><div class=post>{story}</div><div class=more>End.</div>",
                 f"<h1>Head</h1><p><a name=top>Lead.</p><div class=post>{story}</div><div><a href=/x>End</div>End."):
        got = page_text(f"<body>{menu}<div class=page>{page}</div><p>&copy; 2020 Somebody</p></body>")
        assert got.startswith("Head Lead. The story") and got.endswith("End.") and got.count("goes on") == 9, page


def test_text_after_a_drawing_stays():
    for icon in ("<svg class='icon' />", "<svg/>", "<svg><path d='M0 0'/>", "<svg><text>x</text></svg>"):
        assert page_text(f"<article><p>One {icon} two.</p><p>Three.</p></article>") == "One two. Three.", icon
    assert page_text("<p>One <svg/> two <svg><text>x</text></svg> three.</p>") == "One two three."


def test_rarer_template_keeps_its_article(spark):
    # pages made up for the test
    usual = "<body><div class=content><p>The usual story is told at some length here.</p></div></body>"
    rare = "<body><div class=content>Read on</div><div class=story><p>The rarer story, longer than its teaser.</p></div></body>"
    rows = [(i, f"http://h.org/{i}", rare if i == 5 else usual) for i in range(6)]
    got = {r.page_id: r.text for r in html_text.extract_text(
        spark, spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert "The rarer story, longer than its teaser." in got[5] and got[0] == "The usual story is told at some length here."


def test_shards_are_even_and_numbered(spark, folder):
    places = defaultdict(list)
    for row in sharding.document_shards(spark, folder).collect():
        places[row.shard].append(row.slot)
    assert all(sorted(p) == list(range(len(p))) for p in places.values())
    weights = {slot: slot % 50 + 1 for slot in range(sharding.SLOTS)}
    grown = sharding.rebalance(sharding.assign_slots(weights, 16), weights, 17)
    loads = Counter()
    for slot, shard in grown.items():
        loads[shard] += weights[slot]
    assert len(loads) == 17 and max(loads.values()) - min(loads.values()) <= 50


def test_empty_tables(spark, folder):
    for query in (quality.document_quality, near_duplicates.document_classes, personal_data.document_personal_data,
                  exact_copies.document_copies, pieces.document_pieces, toxicity.document_toxicity, mixing.document_mix,
                  token_counts.document_token_counts, html_text.page_texts, sharding.document_shards):
        assert query(spark, os.path.join(folder, "none")).collect() == [], query


def test_apostrophes_in_tags_and_small_asides():
    # pages made up for the test
    assert page_text("<article><p data-by=O'Brien>Two. It's here.</p></article>") == "Two. It's here."
    assert page_text("<p data-by=O'Brien>Two. Its here.</p>") == "Two. Its here."
    page = ("<article><h1>One.</h1><p class=advert>Buy<p>Two. <span class=ad>Buy <span>it</span></span> Three.</p>"
            "<p id=comment-1>Me first!</p><pre>x <span class=comment># four</span></pre><ul><li class=ad>Buy<li>Five.</ul></article>")
    assert page_text(page) == "One. Two. Three. x # four Five."


def test_deep_pages_are_read():
    for unclosed in ("<div>x ", "</section><div class=c>x ", "<a<", "<svg>x "):
        assert len(page_text(unclosed * 30_000)) >= 30_000


def test_equal_texts_share_a_shard(spark, tmp_path):
    texts = [f"text {i} " * 9 for i in range(900)] + ["copied " * 10] * 45  # the copies hold 4% of all bytes
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    rows = sharding.document_shards(spark, str(tmp_path)).collect()
    assert len({r.shard for r in rows if r.doc_id >= 900}) == 1
    held = Counter()
    for r in rows:
        assert r["size"] == len(texts[r.doc_id]) + 1 and r.text_crc32 == zlib.crc32(texts[r.doc_id].encode())
        held[r.shard] += r["size"]
    assert max(held.values()) < 1.05 * min(held.values())


def test_long_white_space_is_counted():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], token_counts.RANKS), "rb") as file:
        ranks = file.read()
    library = token_counts._encoding(ranks)[0]
    for text in ("a" + " " * 20_000 + "b", "a\n" + "\n" * 20_000, "\t" * 15_000 + " b " + " \n" * 9_000 + "\x1c" * 12_000):
        assert token_counts.encode(text, ranks) == library.encode_ordinary(text)
    assert token_counts.count_by_part(" " * 1_000_000, np.array([1_000_000]), ranks)[0] > 0
