"""Token counts, speculative encoding and page texts, against the libraries and made-up pages."""

import os
import random

import numpy as np
import pytest

from sponsornet.llm.html_blocks import LABELLED, classify, extract_text, grow_tree, main_text
from sponsornet.llm.merging import merge
from sponsornet.llm.piece_counts import PieceCounter, token_counts
from sponsornet.llm.queries import tokenizer_file
from sponsornet.llm.word_bpe import WordBpe, encode_and_decode

PARTS = [*"ab cdE'stlvre  \n\t.,!%é漢🙂  12٣<|>ΣİßÅ\x1c\x85\xa0", "<|endoftext|>", "'ll", "   ", "▁", "é", "ΑΣ ", "<s>", "\r\n",
         "<0x0A>", "ﬁ", "Ａ", "　", "the", "ing ", "tion"]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(6)
    return ["", "x" * 3000, "hello " * 2000, *("".join(rng.choices(PARTS, k=rng.randint(1, 50))) for _ in range(3000)),
            *("".join(rng.choices("thesandingre", k=rng.randint(1, 40))) for _ in range(3000))]


def test_counts_equal_the_library(texts):
    import sentencepiece

    path = tokenizer_file("piece_bpe_32k.model")
    counter, library = PieceCounter(path), sentencepiece.SentencePieceProcessor(model_file=path)
    assert [counter.count(t) for t in texts] == [len(ids) for ids in library.encode(texts)]


def test_encoding_and_decoding_equal_the_library(texts):
    from tokenizers import Tokenizer

    path = tokenizer_file("word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    for text, (ids, decoded) in zip(texts, WordBpe(path).encode(texts)):
        wanted = library.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(ids, "<u4").tolist() == wanted, text
        assert decoded == library.decode(wanted, skip_special_tokens=False)


def test_merging_takes_the_lowest_rank_then_the_leftmost():
    ranks = {("a", "b"): 1, ("b", "a"): 0, ("ba", "ba"): 2}
    assert merge(list("ababa"), ranks) == ["a", "baba"]
    assert merge(["a"], ranks) == ["a"] and merge([], ranks) == []


def test_tables_with_missing_texts_and_none(spark):
    frame = spark.createDataFrame([(1, None, 5), (2, "ab c", 6)], "doc_id long, text string, n_tokens long")
    counts = {r["doc_id"]: r for r in token_counts(frame, tokenizer_file("piece_bpe_32k.model"), limit=1).collect()}
    assert (counts[1]["n_bytes"], counts[1]["n_tokens"], counts[1]["over_limit"]) == (0, 0, False)
    assert counts[2]["n_bytes"] == 4 and counts[2]["over_limit"]
    coded = {r["doc_id"]: r for r in encode_and_decode(frame, tokenizer_file("word_bpe_49k.json")).collect()}
    assert (bytes(coded[1]["ids"]), coded[1]["decoded"]) == (b"", "")
    assert token_counts(frame.limit(0), tokenizer_file("piece_bpe_32k.model")).count() == 0
    assert encode_and_decode(frame.limit(0), tokenizer_file("word_bpe_49k.json")).count() == 0


# A made-up page with every part that is not the article, unclosed tags and character references.
PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var t="</p>";</script></head>
<body class="has-sidebar"><header><h1>Site</h1></header><nav><ul><li><a href="/a">A</a><li><a href="/b">B</a></ul></nav>
<div class="cookie-notice">We use cookies to make this site work well for everyone who reads it today.</div>
<!-- <p>hidden</p> --><article><header><h1>Title &amp; more</h1></header><p><b>First  <i>bold</i>\n\n text<br>next
<p>Short.</p><div>R&eacute;sum&#233; a&nbsp;b</div><div class="ad">Buy now</div>
<section id="comments"><article class="comment"><p>I liked this very much and would read it again and again.</p></article></section>
</article><aside>More to read here</aside><form><label>Name</label><input></form><footer>Contact</footer>"""


def test_a_page_is_reduced_to_its_article():
    assert main_text(PAGE) == "Title & more First bold text next Short. Résumé a b"
    assert main_text(None) == main_text("") == main_text("<nav>x</nav>") == ""


def test_pages_without_marked_articles_are_judged_by_words_and_links():
    prose = "A sentence of plain words goes on for a while and says what it has to say. " * 4
    links = "".join(f"<li><a href='/{n}'>Item {n}</a></li>" for n in range(9))
    assert main_text(f"<div><ul>{links}</ul></div><p>{prose}</p><p>{prose}</p><ul>{links}</ul>") == f"{prose}{prose}".strip()


def test_short_paragraphs_of_unmarked_pages_stay_and_long_comments_go():
    menu = "<div class='menu'><a href='/a'>Start</a></div>"
    for sizes in ([12, 15, 20, 14], [30, 12], [47, 21, 18], [60, 16, 40]):
        texts = [" ".join(f"w{i}x{n}" for n in range(size)) for i, size in enumerate(sizes)]
        page = menu + "".join(f"<div>{t}</div>" for t in texts)
        assert main_text(f"{page}<div>All rights reserved</div>") == " ".join(texts), sizes
        for size in (20, 48, 150):
            comments = f"<div class='comments'><p>{'made up ' * size}</p><p>Short one</p></div>"
            assert main_text(page + comments) == " ".join(texts), (sizes, size)


def test_classes_of_an_article_do_not_hide_it():
    for start, end in (("<main class='content with-sidebar'>", "</main>"), ("<article class='post has-comments'>", "</article>")):
        assert main_text(f"{start}<p>Few words.</p><div class='sidebar'>More</div><p>The end.</p>{end}") == "Few words. The end."


def test_the_tree_holds_on_labelled_blocks_it_has_not_seen():
    table = np.array([line.split() for line in LABELLED.strip().split("\n")], dtype=float)
    right = 0
    for fold in range(5):
        held = np.arange(len(table)) % 5 == fold
        tree = grow_tree(table[~held, :-1], table[~held, -1])
        right += (classify(tree, table[held, :-1]) == (table[held, -1] == 1)).sum()
    assert right / len(table) >= 0.85


def test_every_stored_page_gives_its_article(spark, data_dir):
    import re

    pages = spark.read.parquet(os.path.join(data_dir, "sf0.001", "pages.parquet"))
    got = {r["page_id"]: r["text"] for r in extract_text(pages).collect()}
    for page in pages.collect():
        article = re.search(r"(?s)<article>(.*?)</article>", page["html"])
        assert got[page["page_id"]] == main_text(article[0] if article else ""), page["page_id"]
        if article:
            from html import unescape
            assert got[page["page_id"]].split() == unescape(re.sub(r"<[^>]*>", " ", article[1])).split()


PROSE = "This made up paragraph has quite a few words in it, so that it reads like the text of a page."


@pytest.mark.parametrize("start,end", [
    ("<div class='content with-sidebar'>", "</div>"), ("<div id='page-no-sidebar'>", "</div>"),
    ("<form action='/'><div>", "</div></form>"), ("<div class='header'><article>", "</article></div>"),
    ("<a name='top'><div>", "</div>"), ("<article><div class='share-price'>", "</div></article>"),
    ("<article><section class='related-work'>", "</section></article>")])
def test_names_and_wrappers_do_not_hide_the_text_of_a_page(start, end):
    menu = "<nav><a href='/'>Home</a></nav>"
    assert main_text(f"{menu}{start}<p>{PROSE}</p><p>{PROSE}</p>{end}<footer>Contact us</footer>") == f"{PROSE} {PROSE}"


def test_titles_in_entry_headers_and_lines_split_by_breaks_stay():
    page = f"<article><div class='entry-header'><h1><a href='/x'>A title</a></h1></div><p>{PROSE}</p></article>"
    assert main_text(page) == f"A title {PROSE}"
    lines = [f"Line {n} of it" for n in range(8)]
    assert main_text("<div>" + "<br>".join(lines) + "</div>") == " ".join(lines)


@pytest.mark.parametrize("page", ["<a " * 300_000, "<div>" * 10_000 + "x</p>" * 100_000, "<div class='menu'>" * 50_000 + PROSE])
def test_malformed_pages_take_time_in_proportion_to_their_length(page):
    import time

    began = time.process_time()
    main_text(page)
    assert time.process_time() - began < 10
