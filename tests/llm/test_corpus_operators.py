"""Corpus operators against plain versions, on small rows made up for the tests."""

from __future__ import annotations

import hashlib
import math
import random
import re
import time
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

import corpus_pipeline
from radlog.llm import (
    components, license_scan, packing, piece_tokens, quality_lines, quotes, simhash, substring_dedup, toxicity,
    trie_tokens, vector_neighbours,
)

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _texts() -> list[str | None]:
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdeéß", k=rng.randint(2, 8))) for _ in range(400)]
    prose = [" ".join(rng.choices(words, k=n)) + "." for n in (3, 60, 120, 200, 300, 2500)]
    shared = " ".join(rng.choices(words, k=110))
    return [None, "", " \n\t ", *prose, prose[3], prose[4].replace(" ", "  ", 1), prose[2] + "\n" + shared,
            shared + "\n" + prose[1], "a b c d e " * 40, "line one is here\n" * 5, "%% ## $$ || " * 20,
            "Released under the MIT License. CC BY-NC 4.0\nGNU  General Public License, version 3",
            "é" * 900, "x" * 1500, "▁ a <s> \x00 漢字 <|endoftext|>"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "kept", 7) for i, t in enumerate(_texts())]
    # Repeated rows, and columns named like those that operators add.
    return spark.createDataFrame(rows + [rows[5]], "doc_id long, text string, labels string, n_words int").repartition(3)


def _rows(df) -> Counter:
    return Counter(map(tuple, df.collect()))


def _all(docs) -> list[tuple[int, str]]:
    return [(r.doc_id, r.text or "") for r in docs.collect()]


def test_quality_counts(docs):
    def plain(i, t):
        words = WORD.findall(t)
        seen = Counter(tuple(words[k:k + 5]) for k in range(len(words) - 4))
        twice = {j for k in range(len(words) - 4) if seen[tuple(words[k:k + 5])] > 1 for j in range(k, k + 5)}
        lines = [x for x in t.split("\n") if WORD.search(x)]
        return (i, len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", t)), len(lines) - len(set(lines)),
                len(twice), len(words) < 10 or 100 * len(twice) > 20 * len(words))

    judged = quality_lines.judge_documents(docs)
    found = judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")
    assert _rows(found) == Counter(plain(*d) for d in _all(docs))
    kept = {r.doc_id: r.kept for r in judged.where("n_words > 0").collect()}
    assert kept[5] and not kept[15]


@pytest.mark.parametrize("cover", [substring_dedup.BYTES_400, substring_dedup.BYTES_200])
def test_repeated_strings(docs, cover):
    size = cover.length
    data = [(i, t.encode()) for i, t in _all(docs)]
    starts = Counter(b[k:k + size] for _, b in data for k in range(len(b) - size + 1))
    expected = Counter()
    for i, b in data:
        gone = np.zeros(len(b) + 1, bool)
        for k in range(len(b) - size + 1):
            if starts[b[k:k + size]] > 1:
                gone[k:k + size] = True
        kept = bytes(c for c, g in zip(b, gone) if not g)
        expected[i, len(b), int(gone.sum()), int((gone[1:] < gone[:-1]).sum()), hashlib.sha256(kept).hexdigest()] += 1
    cut = substring_dedup.cut_repeats(docs, cover=cover)
    found = Counter((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, hashlib.sha256(r.kept).hexdigest()) for r in cut.collect())
    assert found == expected and sum(k[2] for k in found) > 1000


@pytest.mark.parametrize("cover", [substring_dedup.BYTES_400, substring_dedup.BYTES_200])
def test_difference_cover_meets_every_offset(cover):
    assert {(a - b) % cover.period for a in cover.members for b in cover.members} == set(range(cover.period))


def test_keys_of_a_block_are_sent_once_at_the_cost_of_sorting():
    keys = np.random.default_rng(3).integers(0, 2 ** 64, 1_500_000, dtype=np.uint64)
    keys[-200_000:] = keys[:200_000]

    def seconds(work):
        taken = []
        for _ in range(3):
            start = time.process_time()
            work()
            taken.append(time.process_time() - start)
        return min(taken)

    rows = substring_dedup._key_rows(0, np.split(keys, [600_000]), False, 8)
    sent = np.concatenate([substring_dedup._unpack(k.as_py(), 8) for k in rows.column("keys")])
    assert np.array_equal(sent, np.sort(keys[:-200_000]))
    sending = seconds(lambda: substring_dedup._key_rows(0, [keys], False, 8))
    assert sending < 20 * seconds(lambda: np.sort(keys))


def test_pipeline_cuts_passages_of_over_fifty_words(spark):
    rng = random.Random(12)
    words = ["".join(rng.choices("abcdefgh", k=rng.randint(1, 6))) for _ in range(3000)]
    passage = " ".join(rng.choices([w for w in words if len(w) in (3, 4)], k=51))
    own = [" ".join(rng.choices(words, k=90)) for _ in range(6)]
    rows = [(i, f"{t} {passage} {t[::-1]}" if i < 3 else t) for i, t in enumerate(own)]
    kept = corpus_pipeline.cut_repeated_strings(spark, spark.createDataFrame(rows, "doc_id long, text string"), "").collect()
    assert all(len(r.text) <= len(own[r.doc_id]) * 2 + 1 for r in kept if r.doc_id < 3)
    assert {r.doc_id: r.text for r in kept if r.doc_id > 2} == {i: own[i] for i in (3, 4, 5)}


def test_long_runs_of_marks(spark):
    # Made-up texts: a million blanks, dashes, separators or quote marks in one line.
    texts = [c * 1_000_000 for c in " -·>|»"] + ["a · " * 300_000, "- a" * 300_000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert quality_lines.judge_documents(docs).where("kept").count() == 0
    labels = license_scan.scan_licenses(docs, license_scan.license_word_idf(docs)).select("doc_id", "n_words").collect()
    assert dict(map(tuple, labels)) == {0: 0, 1: 0, 2: 1, 3: 0, 4: 0, 5: 1, 6: 600_000, 7: 300_000}
    blank = spark.createDataFrame([(1, " " * 2_000_000 + "a")], "doc_id long, text string")
    assert packing.pack_documents(blank, packing.read_tokenizer("byte_bpe_50k.json")).first().doc_tokens > 100
    mail = docs.selectExpr("doc_id as message_id", "'t' as thread", "'a' as role", "text")
    assert quotes.link_replies(mail).where("parent_id is not null").count() == 0


def test_piece_ids_and_decoding(docs):
    model = piece_tokens.read_model("piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    expected = Counter((i, ",".join(map(str, library.encode(t))), library.decode(library.encode(t))) for i, t in _all(docs))
    assert _rows(piece_tokens.encode_documents(docs, model)) == expected


def test_word_table_is_bounded_by_bytes(monkeypatch):
    model = piece_tokens.read_model("piece_bpe_32k.model")
    monkeypatch.setattr(piece_tokens, "TABLE_BYTES", 100_000)
    table, rng = piece_tokens.WordTable(model), random.Random(9)
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    for _ in range(40):
        text = "".join(map(chr, rng.choices(range(0x4E00, 0x9000), k=2_000)))  # one word without spaces
        assert table.encode([text]) == [(",".join(map(str, library.encode(text))), library.decode(library.encode(text)))]
        assert sum(map(len, table.ids)) < 60_000


def test_trie_counts_match_word_by_word_segmentation():
    scores = {"▁": -3.0, "a": -2.0, "b": -2.5, "ab": -3.0, "▁a": -2.5, "aba": -9.0, "ba": -3.5}
    trie = trie_tokens.ScoreTrie(scores)

    def best(word):
        if not word:
            return 0.0, 0
        options = [(best(word[:-1])[0] + len(word[-1].encode()) * trie.unknown, best(word[:-1])[1] - len(word[-1].encode()))]
        options += [(best(word[:-n])[0] + scores[word[-n:]], best(word[:-n])[1] - 1)
                    for n in range(1, len(word) + 1) if word[-n:] in scores]
        return max(options)

    rng = random.Random(1)
    for _ in range(300):
        word = "▁" + "".join(rng.choices("abé", k=rng.randint(0, 7)))
        assert trie.count(word) == -best(word)[1]


def test_long_text_without_spaces_is_counted():
    scores = {"▁": -3.0, "a": -2.0, "b": -2.5, "ab": -3.0, "ba": -4.0, "abba": -5.5}
    trie = trie_tokens.ScoreTrie(scores)
    word = "▁" + "".join(random.Random(8).choices("ab漢", k=100_000))
    best = [(0.0, 0)]
    for end in range(1, len(word) + 1):
        size = len(word[end - 1].encode())
        options = [(best[-1][0] + size * trie.unknown, best[-1][1] - size)] if word[end - 1] not in scores else []
        options += [(best[end - n][0] + scores[word[end - n:end]], best[end - n][1] - 1)
                    for n in (1, 2, 4) if n <= end and word[end - n:end] in scores]
        best.append(max(options))
    assert trie.count(word) == trie.count(word) == -best[-1][1]
    assert sum(map(len, trie.nodes)) + sum(map(len, trie.terminal)) < 10_000


def test_simhash_classes(spark, docs):
    rng = random.Random(3)
    near = [0, 1, 3, 7, 1 << 63, 1 << 40 | 1 << 20, 1 << 40, *(rng.getrandbits(64) for _ in range(50))]
    signed = [(n - (1 << 64) if n >> 63 else n,) for n in near]
    links = simhash.fingerprint_links(spark.createDataFrame(signed, "fingerprint long"))
    found = {r.node: r.component for r in components.connected_components(links).collect()}
    group = {near[k] if k != 4 else -(1 << 63) for k in range(7)}
    assert set(found) == group and len(set(found.values())) == 1
    marks = {r.doc_id: r.component_id for r in simhash.near_duplicates(docs).collect()}
    assert len(marks) == len(_texts())
    assert (marks[0], marks[1], marks[2], marks[9], marks[10]) == (0, 0, 0, 6, 7)


def test_components_of_a_long_chain_and_of_nothing(spark):
    chain = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(99, 99), (70, 71)], "a long, b long")
    assert _rows(components.connected_components(chain)) == Counter([(i, 0) for i in range(61)] + [(70, 70), (71, 70)])
    assert components.connected_components(chain.limit(0)).count() == 0


def test_toxicity_learns_unknown_words(spark):
    rng = random.Random(2)
    words = ["".join(rng.choices("mnopq", k=5)) for _ in range(300)]
    rows = []
    for i in range(300):
        text = rng.choices(words, k=40)
        if i % 5 == 0:  # made-up insults with changing endings
            text[3], text[20] = "zorg" + rng.choice(["a", "os", "ul"]), "zorg" + rng.choice(["a", "os", "ul"])
        rows.append((i, " ".join(text), int(i % 5 == 0)))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    lexicon = toxicity.learn_lexicon(table, table.select("doc_id", "toxic").where("doc_id < 200"))
    scores = {r.doc_id: r.toxicity for r in toxicity.score_documents(table.where("doc_id >= 200"), lexicon).collect()}
    assert all((s >= toxicity.TOXIC_FROM) == (i % 5 == 0) for i, s in scores.items())
    grammar = toxicity.Grammar(toxicity.learn_lexicon(table, table.select("doc_id", "toxic").limit(0)))
    assert grammar.score("You are an idiot and a moron.") > 0.7 > grammar.score("They said idiot.") > grammar.score(None)


def test_clauses_are_scored_by_target_negation_and_report():
    grammar = toxicity.Grammar(toxicity.Lexicon({"idiot": 2.0}, {}, 0.0))
    weights = {"idiot": 2.0, "you idiot": 3.0, "idiot, you": 3.0, "you are the biggest idiot": 2.0, "you are no idiot": 0.6,
               "He said: you idiot": 0.8, "He said so. You idiot": 3.0, "(kill you)": 1.0, "kill time": 0.0, "never kill them": 0.0,
               "kill the idiot": 3.0, "she wrote that they would kill him": 0.0, "": 0.0, None: 0.0}
    for text, weight in weights.items():
        assert math.isclose(grammar.score(text), 1 / (1 + math.exp(-weight))), text


def test_composed_transducers_equal_one_after_the_other():
    rng = random.Random(5)
    single = [toxicity.after({"target"}, {"insult": "aimed insult"}), toxicity.after({"negation"}, {"aimed insult": "denied insult"}, 2),
              toxicity.after({"report"}, {"insult": "told insult"}, None)]
    for _ in range(200):
        classes = rng.choices(["other", "insult", "target", "negation", "report", "threat"], k=rng.randint(0, 12))
        expected = classes
        for transducer in single:
            expected = transducer.rewrite(expected)
        assert toxicity.compose(*single).rewrite(classes) == expected


def test_license_places(docs):
    idf = license_scan.license_word_idf(docs)
    found = {r.doc_id: r for r in license_scan.scan_licenses(docs, idf).collect()}
    row = found[len(_texts()) - 4]
    assert (row.n_words, row.n_base, row.first_word, row.last_word) == (16, 3, 3, 10)
    assert row.base_labels == "cc-by,gpl,mit" and row.labels == "cc-by,cc-by-nc,gpl,gpl-3.0,mit" and 0 < row.score < 1
    assert (found[0].n_words, found[0].n_base, found[0].first_word, found[0].labels, found[0].score) == (0, 0, None, "", 0)


def test_packing_holds_every_token_once(docs):
    content = packing.read_tokenizer("byte_bpe_50k.json")
    library = Tokenizer.from_str(content)
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in packing.pack_documents(docs, content).collect():
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append((r.offset, r.length))
    for places in sequences.values():
        assert [o for o, _ in sorted(places)] == [sum(n for _, n in sorted(places)[:k]) for k in range(len(places))]
        assert sum(n for _, n in places) <= packing.CAPACITY
    for i, text in _all(docs):
        ids = np.array(library.encode(text, add_special_tokens=False).ids + [packing.END_ID], "<u4")
        copies = 2 if i == 5 else 1
        assert sum(p.length for p in pieces[i]) == copies * len(ids)
        assert all(zlib.crc32(ids[p.start:p.start + p.length].tobytes()) == p.ids_crc32 for p in pieces[i])


def test_quotes_link_replies(spark):
    # Made-up mail for the test.
    rows = [(1, "t", "a", "First\n mail"), (2, "t", "b", "Answer\n> first mail"),
            (3, "t", "a", "Thanks\n> Answer\n> > First\n>> mail"), (4, "t", "c", "Other\n> never written"),
            (5, "u", "c", "First mail"), (6, "t", "c", None)]
    found = quotes.link_replies(spark.createDataFrame(rows, "message_id long, thread string, role string, text string"))
    assert {(r.message_id, r.conversation_id, r.parent_id, r.depth, r.reply) for r in found.collect()} == {
        (1, 1, None, 0, "First\n mail"), (2, 1, 1, 1, "Answer"), (3, 1, 2, 2, "Thanks"), (4, 4, None, 0, "Other"),
        (5, 5, None, 0, "First mail"), (6, 6, None, 0, "")}


def test_conversations_follow_replies(spark):
    # Made-up mail for the test: each message quotes only the one before, one skips a blank message.
    rows = [(1, "t", "a", "First"), (2, "t", "b", "Second\n> First"), (3, "t", "a", "Third\n> Second"),
            (4, "t", "b", "\n> Third"), (5, "t", "a", "Fifth\n> \n> > Third"), (6, "t", "b", "Sixth\n> lost\n> > gone\n> > > Fifth")]
    found = quotes.link_replies(spark.createDataFrame(rows, "message_id long, thread string, role string, text string"))
    assert {(r.message_id, r.conversation_id, r.parent_id) for r in found.collect()} == {
        (1, 1, None), (2, 1, 1), (3, 1, 2), (4, 1, 3), (5, 1, None), (6, 1, None)}


def test_places_in_conversations_match_a_walk_up_the_links(spark):
    # Made-up mail for the test: each message quotes only its parent; the last ones repeat and quote each other.
    rng = random.Random(11)
    parents = {i: rng.choice([None, *range(max(1, i - 4), i)]) if i > 1 else None for i in range(1, 120)}
    rows = [(i, "t", "a", f"text {i}" + (f"\n> text {p}" if p else "")) for i, p in parents.items()]
    rows += [(i, "u", "a", "+1\n> +1") for i in (500, 501, 502)] + [(503, "u", "b", "Fine\n> +1"), (None, "t", "b", "Lost id\n> text 7")]

    def place(i):
        return (i, 0) if not parents[i] else (place(parents[i])[0], place(parents[i])[1] + 1)

    expected = {(i, *place(i)) for i in parents} | {(500, 500, 0), (501, 500, 1), (502, 500, 1), (503, 500, 1)}
    expected.add((None, place(7)[0], place(7)[1] + 1))
    found = quotes.link_replies(spark.createDataFrame(rows, "message_id long, thread string, role string, text string"))
    assert {(r.message_id, r.conversation_id, r.depth) for r in found.collect()} == expected


def test_parts_of_a_message_find_it(spark):
    # Made-up mail for the test.
    rows = [(1, "t", "a", "Hello all"), (2, "t", "a", "Hello all\n\nOne plan is\nthis.\n\nAnother is that.\nWhich one?"),
            (3, "t", "b", "> One plan is this.\nNo.\n> Which one?\nThe other."), (4, "t", "c", "> Hello all\n> Another is that.\n> Which one?\nBoth."),
            (5, "t", "d", "> Hello all\nHello all")]
    found = quotes.link_replies(spark.createDataFrame(rows, "message_id long, thread string, role string, text string"))
    assert {(r.message_id, r.conversation_id, r.parent_id) for r in found.collect()} == {
        (1, 1, None), (2, 2, None), (3, 2, 2), (4, 2, 2), (5, 1, 1)}


def test_vector_links(spark, monkeypatch):
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(40, 16))
    vectors = np.concatenate([vectors, vectors[:9] + 0.05 * rng.normal(size=(9, 16)), vectors[:2]])
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [float("inf")] + [1.0] * 15, [None] + [1.0] * 15]
    rows += [(100 + i, v) for i, v in enumerate(odd)]
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = units @ units.T >= 0.9
    expected = {i: (int(near[i].sum()) - 1, int(np.flatnonzero(near[i])[0])) for i in range(len(vectors))}
    expected |= {100 + i: (0, 100 + i) for i in range(len(odd))}
    monkeypatch.setattr(vector_neighbours, "BLOCK", 2)  # splits buckets of three and more
    found = vector_neighbours.near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    assert {r.vec_id: (r.n_links, r.component_id) for r in found.collect()} == expected


def test_vectors_just_above_the_least_cosine_are_linked(spark):
    rng = np.random.default_rng(6)
    ones = rng.normal(size=(1500, 64))
    ones /= np.linalg.norm(ones, axis=1, keepdims=True)
    across = rng.normal(size=ones.shape)
    across -= (across * ones).sum(axis=1, keepdims=True) * ones
    across /= np.linalg.norm(across, axis=1, keepdims=True)
    cosines = rng.uniform(0.9001, 0.92, (len(ones), 1))
    vectors = np.concatenate([ones, cosines * ones + np.sqrt(1 - cosines ** 2) * across])
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    found = vector_neighbours.near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    linked = found.where("vec_id >= 1500 and n_links = 1 and component_id = vec_id - 1500").count()
    assert linked >= 0.998 * len(ones)


def test_one_document_of_each_class_stays(spark):
    prose = [t for t in _texts() if t and len(t) > 300][:5]
    ids = [None, None, None, 7, 7]
    rows = [(i, t, "en") for i, t in zip(ids, prose)] + [(None, prose[0], "en"), (9, prose[1], "en"), (7, prose[3], "en")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert _rows(found) == Counter([(None, prose[0], "en"), (9, prose[1], "en"), (None, prose[2], "en"),
                                    (7, prose[3], "en"), (7, prose[4], "en")])


def test_empty_tables(docs):
    none = docs.limit(0)
    idf = license_scan.license_word_idf(none)
    for found in (quality_lines.judge_documents(none), substring_dedup.cut_repeats(none), simhash.near_duplicates(none),
                  license_scan.scan_licenses(none, idf), packing.pack_documents(none, packing.read_tokenizer("byte_bpe_50k.json")),
                  piece_tokens.encode_digests(none, piece_tokens.read_model("piece_bpe_32k.model"))):
        assert found.count() == 0
