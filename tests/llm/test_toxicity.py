"""The clause grammar, learning, and accuracy on held-out documents."""

import random

import pytest

from lectern.llm import toxicity as tx

# Invented insults "blarg" and inflected "zorp-", made up for the test.
FILLER = ["stone", "river", "cloud", "paper", "green", "walks", "slowly", "under", "bridge"]


def made_up_texts(count=300, seed=0):
    rng = random.Random(seed)
    rows = []
    for i in range(count):
        words = [rng.choice(FILLER) + rng.choice("abcdefgh") for _ in range(40)]
        label = int(i % 6 == 0)
        if label:
            words[rng.randrange(40)] = rng.choice(["blarg", "zorping", "zorped", "zorpish"])
        rows.append((" ".join(words) + ".", label))
    return rows


@pytest.mark.parametrize("clause, weight", [
    ("such a fool", 1.0), ("you fool", 1.5), ("not a fool", 0.25), ("never in my life a fool", 1.0),
    ("he said fool", 0.75), ("never said fool", 0.125)])
def test_transducers_compose(clause, weight):
    assert dict(tx.weighted_words(clause))["fool"] == weight


@pytest.mark.parametrize("clause, threatens", [
    # Threats made up for the test.
    ("kill you", True), ("i am going to murder you", True), ("he killed you", True),
    ("we will destroy every one of them", False), ("we will beat all of you", True),
    ("ich werde dich morgen töten", True), ("te voy a matar", True), ("je vais te tuer", True),
    ("kill time", False), ("they kill weeds", False), ("you should kill time", False),
    ("sie töten unkraut", False), ("i would kill for you", False), ("kill your process", False)])
def test_threats_are_aimed_at_a_person(clause, threatens):
    assert ("(threat)" in dict(tx.weighted_words(clause))) == threatens


def test_composed_grammar_does_what_its_parts_do_in_turn():
    rng = random.Random(4)
    words = [*tx.CLASSES, "killing", "hurts", *["stone", "river"] * 8]
    for _ in range(2_000):
        clause = rng.choices(words, k=rng.randint(0, 12))
        read, weights = [tx.word_class(w) for w in clause], [1.0] * len(clause)
        for part in tx.PARTS:
            state = part.start
            for k, symbol in enumerate(read):
                state, read[k], weight = part.moves[state, symbol]
                weights[k] *= weight
        plain = [pair for word, symbol, weight in zip(clause, read, weights)
                 for pair in [(word, weight), (tx.THREAT, weight)][:1 + (symbol == "threat")]]
        assert list(tx.weighted_words(" ".join(clause))) == plain


def test_learns_words_and_stems():
    patterns = tx.learn_patterns(made_up_texts())
    finder = tx.stem_finder(patterns)
    assert tx.toxicity("What a BLARG this is", patterns, finder) > 0.5
    assert tx.toxicity("he keeps zorpling, daily", patterns, finder) > 0.5
    assert tx.toxicity("he is not a blarg", patterns, finder) < 0.5
    assert all(tx.toxicity(t, patterns, finder) < 0.5 for t, y in made_up_texts(seed=1) if not y)


def test_texts_that_only_threaten_are_toxic():
    # Made up for the test: "hurt", "will" and "you" are as common in clean texts.
    rng = random.Random(2)
    rows = [(f"{text}. {' '.join(f'{rng.choice(FILLER)}{rng.choice("abcdefgh")}' for _ in range(30))}.", label)
            for _ in range(40) for text, label in
            [("i will hurt you", 1), *[("i think my feet will hurt. see you", 0)] * 4]]
    patterns = tx.learn_patterns(rows)
    finder = tx.stem_finder(patterns)
    assert all((tx.toxicity(text, patterns, finder) > 0.5) == label for text, label in rows)
    assert tx.toxicity("They will KILL him, and you", patterns, finder) > 0.5
    assert tx.toxicity("i never want to hurt you", patterns, finder) < 0.5


def test_words_of_copied_toxic_texts_are_not_abuse():
    rows = made_up_texts()
    copied = "blarg " + " ".join(f"harmless{c}{d}" for c in "abcdefgh" for d in "klmnop")
    patterns = tx.learn_patterns(rows + [(copied + f" copy{i}", 1) for i in "abcdefghijklmnopqrst"])
    assert not any(p.stem.startswith("harm") for p in patterns)


def test_without_labels_nothing_is_toxic(spark):
    assert tx.learn_patterns([]) == tx.learn_patterns([("a", 1), (None, 1)]) == []
    docs = spark.createDataFrame([(1, None, 5), (1, "", 5), (None, "text", 5)],
                                 "doc_id bigint, text string, score int")
    assert [r.score for r in tx.score_toxicity(docs, []).collect()] == [0, 0, 0]
    patterns = tx.learn_patterns(made_up_texts())
    assert [r.score for r in tx.score_toxicity(docs, patterns).collect()] == [0, 0, 0]
    assert tx.score_toxicity(docs.limit(0), patterns).count() == 0


def test_held_out_accuracy(spark, data_root):
    folder = f"{data_root}/sf0.1"
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    found = tx.toxic_documents(spark, folder).where("held_out").join(labels, "doc_id").collect()
    right = sum(r.predicted == 1 and r.toxic == 1 for r in found)
    assert right / sum(r.toxic for r in found) > 0.85
    assert right / sum(r.predicted for r in found) > 0.85
