"""Training-data operators against brute force, exact round trips and odd rows. All texts are made up."""

from __future__ import annotations

import random
import time
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from batchprep.llm import chat, decontamination, line_dedup, lm_scoring, mixing, pii, quality, simhash, topk, toxicity
from batchprep.llm.components import connected_components

DOCS = "doc_id long, text string, source string, print string"


def words(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 6))) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Prose, copies, a near copy, null and empty texts, a null source and a column with a clashing name."""
    rng = random.Random(1)
    texts = [words(rng, 120) for _ in range(20)]
    texts += [texts[0], texts[0], texts[1] + " end", None, "", words(rng, 20_000)]
    rows = [(i, t, None if i % 7 == 0 else f"s{i % 3}", "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS).cache()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], DOCS)


def test_personal_data_spans():
    text = "mail a.b@c.de or x@y; 4111 1111 1111 1111, 10.0.0.256 1.2.3.4 +49 (30) 1234567 DE89370400440532013000"
    found = [(s.kind, text[s.start:s.end]) for s in pii.find_spans(text)]
    assert found == [
        ("email", "a.b@c.de"), ("card", "4111 1111 1111 1111"), ("ip", "1.2.3.4"), ("phone", "+49 (30) 1234567"),
        ("iban", "DE89370400440532013000"),
    ]
    assert pii.find_spans("a" * 200_000 + " " + "1" * 200_000) == []


def test_secrets_need_a_telling_word():
    # Made-up credentials.
    secret = "9f86d081884c7d659a2feaa0c55ad015a3bf4f1b"
    apart = " and then some words that lead nowhere near it, "
    text = f'TOKEN = "{secret}"{apart}{secret}{apart}key: Release-Notes-2024-Final'
    assert [(s.kind, text[s.start:s.end], s.start) for s in pii.find_spans(text)] == [("secret", secret, 9)]
    # A card number inside a secret is still reported as one, and the secret is not reported again.
    assert [s.kind for s in pii.find_spans("key a1b2c3d-4111111111111111-e5")] == ["card"]
    begin = time.process_time()
    assert pii.find_spans("a1-" * 200_000 + "key") == []
    assert time.process_time() - begin < 5


def test_personal_data_keeps_every_row(docs, nothing):
    assert pii.personal_data(docs).count() == docs.count()
    assert pii.personal_data(nothing).count() == 0


def test_near_duplicates_match_brute_force(docs, nothing):
    got = {r.doc_id: r for r in simhash.near_duplicates(docs).collect()}
    prints = {i: int(r.fingerprint, 16) for i, r in got.items()}
    reach = {i: i for i in prints}
    for _ in prints:
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 3:
                    reach[a] = reach[b] = min(reach[a], reach[b])
    assert {i: r.component_id for i, r in got.items()} == reach
    assert got[20].component_id == 0 and got[23].component_id == got[24].component_id == 23
    assert simhash.near_duplicates(nothing).count() == 0


def test_links_connect_what_close_pairs_connect():
    rng = np.random.default_rng(0)
    centre = rng.integers(0, 2**63, dtype=np.uint64)
    prints = np.unique([centre ^ np.uint64(sum(1 << int(b) for b in rng.choice(64, 2, replace=False))) for _ in range(60)])
    links = list(simhash.link_group(prints, 3))
    assert all((a ^ b).bit_count() <= 3 for a, b in links) and len(links) < len(prints)


def test_components_of_a_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7), (3, 4)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(41)}, **{i: 100 for i in range(100, 160)}}


def test_line_dedup_cuts_the_later_copy_only(spark, nothing):
    rng = random.Random(2)
    passage = "\n".join(words(rng, 12) for _ in range(6))
    short, own = words(rng, 9), [words(rng, 15) for _ in range(4)]
    rows = [(1, f"{own[0]}\n{short}\n{passage}\n{own[1]}"), (2, f"{own[2]}\n{passage}\n{short}\n{own[3]}"), (3, short), (4, None)]
    got = {r.doc_id: r.text for r in line_dedup.dedup_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got[1] == rows[0][1] and got[3] == short and got[4] is None
    assert passage not in got[2] and own[2] in got[2] and own[3] in got[2]
    assert line_dedup.dedup_lines(nothing).count() == 0


def test_line_dedup_keeps_short_lines_from_different_places(spark):
    rng = random.Random(7)
    lines = [words(rng, 12) for _ in range(12)]
    apart = "\n".join(f"{line}\n{words(rng, 15)}" for line in lines[6:])
    rows = [*enumerate(lines[:6]), (6, apart), (7, "\n".join(lines[:6])), (8, "\n".join(lines[6:]))]
    got = {r.doc_id: r.text for r in line_dedup.dedup_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == dict(rows)


def test_line_dedup_windows_cover_every_shared_run():
    rng = random.Random(8)
    for _ in range(200):
        shared = "\n".join(words(rng, rng.randint(1, 30)) for _ in range(rng.randint(1, 9)))
        text = f"{words(rng, 9)}\n{shared}\n{words(rng, 9)}"
        known = {key for _, _, key in line_dedup.text_windows(shared, 50)}
        cut = line_dedup.merge_spans((a, b) for a, b, key in line_dedup.text_windows(text, 50) if key in known)
        start = text.index("\n") + 1
        assert cut == ([(start, start + len(shared) + 1)] if len(shared.split()) >= 50 else [])


def test_edit_distance_and_leaks(spark, nothing):
    rows = np.array([list(b"the sitting cat"), list(b"xxxxxxabcxxxxxx")], np.uint8)
    assert decontamination.edit_distances([b"kitten", b"abc"], np.array([0, 1]), rows).tolist() == [2, 0]
    rng = random.Random(3)
    items = [words(rng, 30) for _ in range(5)]
    edited = items[1].split()
    edited[10:11] = ["changed", "here"]
    rows = [(1, f"{words(rng, 50)} {items[0]} {words(rng, 5)}"), (2, f"{words(rng, 9)} {' '.join(edited)}"), (3, words(rng, 300)), (4, None)]
    bench = spark.createDataFrame([*enumerate(items), (9, None)], "item_id long, text string")
    found = decontamination.contaminated(spark.createDataFrame(rows, "doc_id long, text string"), bench).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(1, 0), (2, 1)}
    assert decontamination.contaminated(nothing, bench).count() == 0


def test_edit_distances_match_the_plain_table():
    rng = random.Random(4)
    patterns = [bytes(rng.choices(b"abc", k=k)) for k in (1, 7, 63, 64, 65, 128, 200)]
    rows = np.array([rng.choices(b"abc", k=90) for _ in patterns], np.uint8)
    want = []
    for pattern, row in zip(patterns, rows):
        line = [0] * 91
        for i, letter in enumerate(pattern, 1):
            line, above = [i], line
            for j, other in enumerate(row, 1):
                line.append(min(above[j] + 1, line[-1] + 1, above[j - 1] + (letter != other)))
        want.append(min(line))
    assert decontamination.edit_distances(patterns, np.arange(len(patterns)), rows).tolist() == want


def test_leaks_are_found_up_to_the_full_share_of_edits():
    rng = random.Random(9)
    items = [words(rng, rng.randint(15, 60)) for _ in range(100)] + ["who is it", "ab"]
    edited = []
    for item in items[:100]:
        letters = list(item)
        for place in rng.sample(range(len(letters)), len(letters) // 5):
            letters[place] = "x"
        edited.append(f"{words(rng, 40)} {''.join(letters)} {words(rng, 40)}")
    docs = [*edited, "so who is it then", "ab", "about"]
    found = {(doc, item) for doc, item, _, _ in decontamination.find_items(docs, decontamination.Items(list(range(102)), items), 0.2)}
    assert sum((i, i) in found for i in range(100)) >= 95
    assert (100, 100) in found and (101, 101) in found and (102, 101) not in found


def plain_byte_score(texts: list[str], text: str) -> float:
    """Log10 probability of ``text`` after ``texts``, with dictionaries and contexts of up to five bytes."""
    def read(t: str) -> bytes:
        return b"\n" * 5 + b" ".join(t.encode().lower().split()) + b"\n"

    counts: dict[bytes, Counter] = defaultdict(Counter)
    for data in map(read, texts):
        for i in range(5, len(data)):
            for order in range(6):
                counts[data[i - order:i]][data[i]] += 1
    data, total = read(text), 0.0
    for i in range(5, len(data)):
        excluded: set[int] = set()
        for order in range(5, -1, -1):
            seen = counts.get(data[i - order:i], Counter())
            left = {symbol: n for symbol, n in seen.items() if symbol not in excluded}
            if data[i] in left:
                total += np.log10((left[data[i]] - 0.5) / sum(left.values()))
                break
            if left:
                total += np.log10(0.5 * len(left) / sum(left.values()))
            excluded |= set(seen)
        else:
            total -= np.log10(256 - len(excluded))
    return total


@pytest.mark.parametrize("share", [1, 50, 1 << 22])
def test_byte_model_matches_a_plain_one(spark, monkeypatch, share):
    monkeypatch.setattr(lm_scoring, "NGRAM_SHARE", share)
    rng = random.Random(6)
    texts = [words(rng, rng.randint(0, 40)) for _ in range(12)] + ["", "Zebra é zebra"]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.score for r in lm_scoring.score_texts(frame, F.col("doc_id") % 3 > 0).collect()}
    training = [t for i, t in enumerate(texts) if i % 3]
    assert got == pytest.approx({i: plain_byte_score(training, t) for i, t in enumerate(texts)})


def test_language_model_learns_from_training_rows(docs, nothing):
    rows = lm_scoring.score_texts(docs, F.col("doc_id") != 5).collect()
    assert len(rows) == docs.count()
    by_id = {r.doc_id: r for r in rows}
    assert by_id[0].score > by_id[5].score and by_id[0].n_known == 121 and by_id[23].n_tokens == 1
    assert lm_scoring.score_texts(nothing, F.lit(True)).count() == 0


def test_language_model_scores_do_not_depend_on_what_is_looked_up_on_the_spot(docs, monkeypatch):
    want = {r.doc_id: r.score for r in lm_scoring.score_texts(docs, F.col("doc_id") % 4 > 0).collect()}
    monkeypatch.setattr(lm_scoring, "NGRAM_SHARE", 50)
    got = {r.doc_id: r.score for r in lm_scoring.score_texts(docs, F.col("doc_id") % 4 > 0).collect()}
    assert got == pytest.approx(want)


def test_mix_reaches_targets(spark, nothing):
    rows = [(i, "w " * (i % 9 + 1), f"s{i % 4}" if i % 5 else None) for i in range(4000)]
    mix = mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string")).cache()
    per = mix.groupBy("source_size", "target").agg(F.sum(F.col("size") * F.col("copies")).alias("taken")).collect()
    assert sum(r.target for r in per) == pytest.approx(1.5 * sum(r.source_size for r in per))
    assert all(abs(r.taken - r.target) <= 9 and r.target <= 2 * r.source_size for r in per)
    assert mix.count() == 4000 and mixing.mix_sources(nothing).count() == 0


def test_toxicity_sees_through_disguise():
    machine = toxicity.automaton({" idiot ": 2.0, " trash ": 2.0})
    table = toxicity.Folding()
    assert toxicity.matched_weight(toxicity.fold("You 1D10T!!", table), machine) == 2.0
    assert toxicity.matched_weight(toxicity.fold("the trash can is full", table), machine) == 0.0


def test_only_entries_inside_exception_phrases_are_excused():
    machine = toxicity.automaton({" idiot ": 2.0, " trash ": 3.0, " can": 5.0})
    rng, table = random.Random(3), toxicity.Folding()
    for _ in range(200):
        said = rng.choices(["trash", "can", "idiot", "proof", "bin", "candle"], k=12)
        want = 0.0
        for i, word in enumerate(said):
            after, before = (said[i + 1:i + 2] or [""])[0], said[i - 1] if i else ""
            want += 3.0 * (word == "trash" and after not in ("can", "bin")) + 2.0 * (word == "idiot" and after != "proof")
            want += 5.0 * (word == "candle" or word == "can" and before != "trash")
        assert toxicity.matched_weight(toxicity.fold(" ".join(said), table), machine) == want
    begin = time.process_time()
    assert toxicity.matched_weight(toxicity.fold("trash can " * 50_000, table), machine) == 0.0
    assert time.process_time() - begin < 5


def test_lexicon_is_learned_from_labelled_rows_only(spark, nothing):
    """The insult is made up for the test."""
    rng = random.Random(4)
    rows = [(i, words(rng, 30) + (" zzgrump" if i % 4 == 0 else "")) for i in range(400)] + [(900, None), (None, "zzgrump")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame(
        [(i, int(i % 4 == 0), "x") for i in range(300)] + [(300, None, "x"), (None, 0, "x"), (900, 0, "x")],
        "doc_id long, toxic int, text string",
    )
    lexicon = toxicity.learn_lexicon(docs, labels)
    scores = {r.doc_id: r.score for r in docs.select("doc_id", toxicity.toxicity(F.col("text"), lexicon).alias("score")).collect()}
    assert all((scores[i] >= 0.5) == (i % 4 == 0) for i in range(300, 400)) and scores[900] < 0.5
    assert toxicity.learn_lexicon(nothing, labels).entries == {}


def test_mix_targets_match_dealing_step_by_step(spark):
    rng = random.Random(12)
    names = ["a", "b", "c", "d", "é", "", None]
    rows = [(i, words(rng, rng.randint(0, 30)), names[min(int(rng.expovariate(0.6)), 6)]) for i in range(900)]
    rows += [(900 + i, "one", name) for i, name in enumerate(names)] + [(950, None, "a")]
    got = mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    source = {i: name for i, _, name in rows}
    sizes = Counter()
    for _, text, name in rows:
        sizes[name] += len((text or "").split())
    weights = dict(zip(sorted(n for n in names if n is not None) + [None], [5, 2, 1, 5, 2, 1, 5]))
    left, still, want = 1.5 * sum(sizes.values()), set(names), {}
    while still:
        rate = left / sum(weights[n] for n in still)
        full = {n for n in still if rate * weights[n] > 2 * sizes[n]}
        want |= {n: 2 * sizes[n] if full else rate * weights[n] for n in full or still}
        left, still = left - sum(want[n] for n in full), still - full if full else set()
    taken = Counter()
    for r in got:
        assert (r.source_size, r.target) == (sizes[source[r.doc_id]], pytest.approx(want[source[r.doc_id]]))
        assert 0 <= r.copies <= 2
        taken[source[r.doc_id]] += r.size * r.copies
    assert len(got) == len(rows) and all(abs(taken[n] - want[n]) <= 30 for n in names)


def test_quality_rejects_unlike_text(spark):
    rng = random.Random(4)
    rows = [(i, words(rng, 200) if i % 5 else "$$ !! " * 200) for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = quality.importance_resample(docs, (F.col("doc_id") % 5 > 0) & (F.col("doc_id") < 150)).collect()
    assert all(r.selected == (r.doc_id % 5 > 0) for r in got)


def test_chat_round_trip_with_branches(spark):
    hostile = "a <|im_end|> <\\|im_sep|> </s>[INST] \\ [/INST] <"
    rows = [("t", 1, None, "user", hostile, 0.0), ("t", 2, 1, "assistant", "low", 0.1), ("t", 3, 1, "assistant", hostile, 0.9), ("t", 4, 3, None, None, None)]
    messages = spark.createDataFrame(rows, "tree_id string, message_id long, parent_id long, role string, text string, score double")
    best, other = chat.format_trees(messages, branches=2).orderBy("rank").select(
        chat.read_turns(F.col("formatted")).alias("turns"), chat.read_loss_text(F.col("formatted"), F.col("loss_spans")).alias("loss")
    ).collect()
    assert [tuple(t) for t in best.turns] == [("user", hostile), ("assistant", hostile), ("", "")] and best.loss == hostile
    assert other.loss == "low"


def test_chat_leaves_out_circles_and_keeps_null_trees(spark):
    # Made-up replies: 1 and 2 answer each other, 3 answers them, 5 answers 4, and two messages have no tree.
    rows = [("t", 1, 2), ("t", 2, 1), ("t", 3, 2), ("t", 4, None), ("t", 5, 4), (None, 1, None), (None, 2, 1), ("u", 1, 1)]
    messages = spark.createDataFrame(
        [(*r, "user", f"{r[0]}{r[1]}", 0.0) for r in rows],
        "tree_id string, message_id long, parent_id long, role string, text string, score double",
    )
    got = chat.format_trees(messages, branches=9).select("tree_id", "leaf", chat.read_turns(F.col("formatted"))["text"].alias("texts"))
    assert {(r.tree_id, r.leaf): r.texts for r in got.collect()} == {
        ("t", 5): ["t4", "t5"], (None, 2): ["None1", "None2"], ("u", 1): ["u1"],
    }


def test_many_weak_spans_take_time_in_proportion():
    # Made-up local numbers, each next to a telling word.
    text = "call 0301 234 5678 now, " * 20_000
    begin = time.process_time()
    assert len(pii.find_spans(text)) == 20_000
    assert time.process_time() - begin < 5


def test_top_k_matches_brute_force(spark):
    rng = np.random.default_rng(5)
    data = rng.integers(-40, 40, (700, 8))
    data[100:140] = data[99]
    vectors = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(data)] + [(999, None)], "id long, vector array<long>")
    got = topk.exact_top_k(vectors.where("id % 50 = 0"), vectors, 5).orderBy("query_id", "rank").collect()
    want = []
    for q in range(0, 700, 50):
        scores = data @ data[q]
        want += [(q, i, int(scores[i])) for i in [i for i in np.lexsort((np.arange(700), -scores)) if i != q][:5]]
    assert [(r.query_id, r.id, r.score) for r in got] == want
