"""Each operator against a plain version or known answers, on small rows made up here."""

import random

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from kontor.llm import decontamination
from kontor.llm.decontamination import find_test_phrases
from kontor.llm.language import identify_languages
from kontor.llm.line_dedup import delete_repeated_lines
from kontor.llm.near_duplicates import aligned_similarity, near_duplicate_classes
from kontor.llm.pieces import PieceEncoder, decode_pieces, default_model, encode_pieces
from kontor.llm.quality import score_documents
from kontor.llm.token_files import count_tokens
from kontor.llm.transcripts import parse_transcripts
from kontor.llm.url_filter import judge_urls
from kontor.llm.vector_graph import nearest_vectors
from kontor.llm.words import shingles, word_numbers

DOCS = "doc_id long, text string, lang string, source string, n_chars long, ids string, words string, `a b` int"
LABELS = "doc_id long, quality int, toxic int"


@pytest.fixture(scope="module")
def model():
    with open(default_model(), "rb") as file:
        return file.read()


def table(spark, rows, schema=DOCS):
    width = schema.count(",") + 1
    return spark.createDataFrame([tuple(r) + (None,) * (width - len(r)) for r in rows], schema)


def words(seed, count):
    pick = random.Random(seed)
    return ["".join(pick.choices("abcdefghij", k=6)) for _ in range(count)]


def odd_docs(spark):
    """A null, an empty and a blank text, a repeated row, a null id and a very long text."""
    long = " ".join(words(1, 30_000))
    return table(spark, [(1, None), (2, ""), (3, " \n "), (4, "same"), (4, "same"), (None, "same"), (5, long, "en", "a", 9)])


def test_pieces_match_the_library(model):
    encoder, library = PieceEncoder(model), SentencePieceProcessor(model_proto=model)
    pick = random.Random(7)
    pieces = [library.id_to_piece(i).replace("▁", " ") for i in range(259, library.get_piece_size())]
    texts = ["", " ", "\0", "a  b\n\n c▁d", "漢字😀é", "x" * 5_000, " " * 300]
    texts += ["".join(pick.choices(pieces[:pick.choice((300, 30_000))], k=8)) for _ in range(3_000)]
    for text in texts:
        assert encoder.encode(text).tolist() == library.encode(text, add_bos=True, add_eos=True)


def test_pieces_and_token_files_over_odd_rows(spark, model):
    docs = odd_docs(spark)
    library = SentencePieceProcessor(model_proto=model)
    found = decode_pieces(encode_pieces(docs, model), model).collect()
    expected = sorted((r.doc_id or 0, r.text or "") for r in docs.collect())
    assert sorted((r.doc_id or 0, r.text) for r in found) == expected
    counts = count_tokens(docs, model, block_bytes=64).collect()  # documents reach over many blocks
    assert sorted((r.doc_id or 0, r.n_tokens) for r in counts) == sorted(
        (i, len(library.encode(text)) + 1) for i, text in expected)


def test_words_of_other_documents_are_not_near(spark):
    docs = table(spark, [(1, "some words and alpha"), (2, "beta " + "then " * 30), (3, "beta x alpha")]).coalesce(1)
    found = find_test_phrases(docs, table(spark, [(7, "alpha beta")], "item_id long, text string")).collect()
    assert {r.doc_id: r.near_items for r in found} == {1: [], 2: [], 3: [7]}


def test_phrases_exact_near_and_absent(spark):
    item = words(2, 14)
    moved = [*item[:5], "extra", *item[5:10]]
    docs = table(spark, [(1, " ".join(["x", *item[:11], "y"]).upper()), (2, " ".join(moved)), (3, " ".join(item[:9])),
                         (4, None), (5, "Short, item!"), (5, "Short, item!"), (6, "item short")])
    benchmark = table(spark, [(7, " ".join(item)), (7, " ".join(item)), (8, "short item"), (9, None), (None, "y")],
                      "item_id long, text string")
    found = sorted((r.doc_id, r.n_words, r.n_hit, r["items"], r.near_items) for r in find_test_phrases(docs, benchmark).collect())
    assert found == [(1, 13, 12, [7], []), (2, 11, 0, [], [7]), (3, 9, 0, [], []), (4, 0, 0, [], []),
                     (5, 2, 2, [8], []), (5, 2, 2, [8], []), (6, 2, 0, [], [8])]


def test_phrases_of_many_items_are_found_in_parts(spark, monkeypatch):
    items = [words(seed, 12) for seed in range(30, 34)] + [words(34, 45)]
    docs = table(spark, [(1, " ".join(items[0] + items[3])), (2, " ".join(items[4])), (2, " ".join(items[4])), (3, None),
                         (4, " ".join([*items[4][:5], "extra", *items[4][5:10], *items[4][20:32]])), (None, " ".join(items[1][:11])),
                         (5, " ".join([*items[2][:5], "extra", *items[2][5:10]]))])
    benchmark = table(spark, [(k, " ".join(item)) for k, item in enumerate(items)], "item_id long, text string")

    def found():
        return sorted((r.doc_id or 0, r.n_words, r.n_hit, sorted(r["items"]), r.near_items)
                      for r in find_test_phrases(docs, benchmark).collect())

    whole = found()
    monkeypatch.setattr(decontamination, "PART_WORDS", 20)
    assert found() == whole == [(0, 11, 11, [1], []), (1, 24, 24, [0, 3], []), (2, 45, 45, [4], []), (2, 45, 45, [4], []),
                                (3, 0, 0, [], []), (4, 23, 12, [4], []), (5, 11, 0, [], [2])]


def test_near_duplicates_link_edited_copies_only(spark):
    base = words(3, 200)
    edited = [*base[:100], "new", *base[101:]]
    half = [*base[:100], *words(4, 100)]
    docs = table(spark, [(9, " ".join(base)), (2, " ".join(edited)), (3, " ".join(half)), (4, " ".join(base).upper()),
                         (4, " ".join(base).upper()), (5, None), (6, ""), (7, "one two"), (8, "One, two."), (None, "x")])
    found = {r.doc_id: r.class_id for r in near_duplicate_classes(docs).collect()}
    assert found == {9: 2, 2: 2, 4: 2, 3: 3, 5: 5, 6: 6, 7: 7, 8: 7}


def test_near_duplicates_among_texts_that_share_most_of_a_passage(spark):
    passage, texts = words(20, 170), []
    for seed in range(100, 400):
        own = words(seed, 30)
        texts.append(passage + own)
        if seed % 20 == 0:  # a copy just above the threshold
            texts.append(passage + [w if k % 7 else w + "x" for k, w in enumerate(own, 4)])
    found = {r.doc_id: r.class_id for r in near_duplicate_classes(
        table(spark, [(i, " ".join(t)) for i, t in enumerate(texts)])).collect()}
    parts = [shingles(word_numbers(" ".join(t)), 5) for t in texts]
    linked = {b: a for b in range(len(texts)) for a in range(b) if aligned_similarity(parts[a], parts[b], 0.8) >= 0.8}
    assert len(linked) == 15
    assert found == {i: linked.get(i, i) for i in range(len(texts))}


def test_passages_go_from_later_documents(spark):
    passage = "\n".join(" ".join(words(seed, 20)) for seed in (10, 11, 12))
    docs = table(spark, [(1, f"first\n{passage}\nend"), (2, f"other\n\n{passage}\nlast"), (3, f"{passage}\nmore\n{passage}"),
                         (4, "first\nend"), (5, None), (6, ""), (7, passage), (None, passage)])
    rows = delete_repeated_lines(docs).collect()
    assert {r.doc_id: r.text for r in rows} == {
        1: f"first\n{passage}\nend", 2: "other\n\nlast", 3: "more", 4: "first\nend", 5: None, 6: "", 7: "", None: passage}


def test_neighbours_match_brute_force(spark):
    random_vectors = np.random.default_rng(5).normal(size=(600, 8))
    random_vectors[50:90] = random_vectors[50]  # equal vectors
    rows = [(i, x.tolist()) for i, x in enumerate(random_vectors)]
    odd = [(1_000, None), (1_001, [0.0] * 8), (1_002, [float("nan")] * 8), (1_003, [None] * 8), (1_004, [])]
    vectors = table(spark, [*rows, *odd], "vec_id long, embedding array<double>")
    found = {}
    for r in nearest_vectors(vectors, vectors.where("vec_id % 20 = 0"), 10).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append(r.vec_id)
    hits = 0
    for query in range(0, 600, 20):
        scores = random_vectors @ random_vectors[query]
        best = [i for i in np.lexsort([np.arange(600), -scores]) if i != query][:10]
        hits += len(set(best) & set(found[query]))
    assert len(found) == 30 and hits >= 0.9 * 300
    assert found[60] == [i for i in range(50, 61) if i != 60]


def test_url_rules_and_hosts(spark):
    pages = table(spark, [
        (1, "http://A.Example.org/es/1?x"), (2, "https://x.com/de/#"), (3, "http://x.com/fr/9"), (4, "x.com/de/"), (5, None),
        (6, "http://notorg/es/"), (7, "http://example.org")], "page_id long, url string")
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(pages).collect()}
    assert found == {
        1: ("a.example.org", "/es/1", "example.org/es/", "block"), 2: ("x.com", "/de/", "com/de/", "block"),
        3: ("x.com", "/fr/9", "com/fr/", "allow"), 4: ("", "", None, "allow"), 5: ("", "", None, "allow"),
        6: ("notorg", "/es/", None, "allow"), 7: ("example.org", "", None, "allow")}


def test_templates_follow_the_labelled_branches(spark):
    blocked = [(i, f"http://shop.com/de/{i}") for i in range(60)]
    pages = table(spark, [*blocked, (99, "http://shop.com/xx/1"), (98, "http://other.net/xx/1")], "page_id long, url string")
    found = {r.page_id: r.verdict for r in judge_urls(pages, [("block", "com/de/"), ("allow", "net/de/")]).collect()}
    assert found[99] == "block" and found[0] == "block"


def test_sections_are_judged_by_their_own_urls(spark):
    """Eighty sections four segments down, every other one blocked, with pages that no rule names."""
    rules = [(("allow", "block")[s % 2], f"big.com/a/b/c/s{s}/known") for s in range(80)]
    urls = [(s * 100 + i, f"http://big.com/a/b/c/s{s}/{'known' if i else 'new'}{i}") for s in range(80) for i in range(30)]
    found = judge_urls(table(spark, urls, "page_id long, url string"), rules).collect()
    assert all(r.verdict == ("allow", "block")[r.page_id // 100 % 2] for r in found) and len(found) == len(urls)
    assert {r.template for r in found if r.rule is None} == {f"/*/*/*/s{s}" for s in range(80)}


def test_languages_by_text_and_by_markup(spark):
    docs = table(spark, [(1, "the cat and the dog " * 30, "en"), (2, "der hund und die katze " * 30, "de"), (3, None, "fr"), (4, "x")])
    pages = table(spark, [
        (1, "http://a.de/1", "<html lang='de'><p>der hund und die katze und der hund</p>"),
        (2, "http://a.com/1", "<html lang='en'><script>der hund</script><p>the dog and the cat and the dog</p>"),
        (3, "http://a.com/2", "<html lang='en'>"), (4, None, None)], "page_id long, url string, html string")
    found = {r.page_id: r.lang for r in identify_languages(pages, docs).collect()}
    assert (found[1], found[2], found[3]) == ("de", "en", "en") and found[4] in ("de", "en")


def test_roles_without_markers_are_recovered(spark):
    known = [(c, t, ("user", "assistant")[t % 2], "why?" if t % 2 == 0 else "because " * 40) for c in range(40) for t in range(6)]
    hidden = [(100, t, None, "why?" if t % 2 == 0 else "because " * 40) for t in range(2_500)]  # several pieces
    odd = [(101, 0, None, "Human: hello"), (101, 1, "BOT", "hi"), (None, None, None, None)]
    rows = parse_transcripts(table(spark, [*known, *hidden, *odd], "conv_id long, turn long, role string, text string")).collect()
    found = {(r.conv_id, r.turn): r for r in rows}
    assert len(rows) == len(known) + len(hidden) + len(odd)
    assert all(found[100, t].role == ("user", "assistant")[t % 2] for t in range(2_500))
    assert found[101, 0].rendered == "<|user|>\nhello\n<|end|>" and found[101, 1].role == "assistant"


def test_quality_on_held_out_documents(spark):
    docs, labels = [], []
    for i in range(400):
        bad = i % 4 == 0
        text = " ".join([*words(i, 30), *(["scum", "idiot"] if bad else ["kind"])])  # made up for the test
        docs.append((i, text, "en", f"s{i % 3}", len(text)))
        if i < 300:
            labels.append((i, 1, int(bad)))
    found = {r.doc_id: r.keep for r in score_documents(table(spark, docs), table(spark, labels, LABELS)).collect()}
    assert np.mean([found[i] == (i % 4 != 0) for i in range(300, 400)]) >= 0.95
    unlabelled = score_documents(odd_docs(spark), table(spark, [], LABELS)).collect()
    assert len(unlabelled) == 7 and all(r.keep and r.score is None for r in unlabelled)


def test_empty_tables(spark, model):
    docs, labels = table(spark, []), table(spark, [], LABELS)
    vectors = table(spark, [], "vec_id long, embedding array<float>")
    pages = table(spark, [], "page_id long, url string, html string")
    for found in (
            encode_pieces(docs, model), count_tokens(docs, model), find_test_phrases(docs, table(spark, [], "item_id long, text string")),
            near_duplicate_classes(docs), delete_repeated_lines(docs), score_documents(docs, labels),
            nearest_vectors(vectors, vectors), judge_urls(pages), identify_languages(pages, docs),
            parse_transcripts(table(spark, [], "conv_id long, turn long, role string, text string"))):
        assert found.isEmpty()
