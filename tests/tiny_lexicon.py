"""A minimal lexicon for tests. All word senses and sentiment scores are synthetic."""

# (lemma, part of speech, sense rank, positive score, negative score)
_SENSES = [
    ("pizza", "n", 1, 0, 0),
    ("sushi", "n", 1, 0, 0),
    ("ramen", "n", 1, 0, 0),
    ("dish", "n", 1, 0, 0),
    ("food", "n", 1, 0, 0),
    ("patio", "n", 1, 0, 0),
    ("waiter", "n", 1, 0, 0),
    ("price", "n", 1, 0, 0),
    ("table", "n", 1, 0, 0),
    ("table", "n", 2, 0, 0),
    ("takeout", "n", 1, 0, 0),
    ("good", "n", 1, 0, 0),
    ("eat", "v", 1, 0, 0),
    ("great", "a", 1, 0.75, 0),
    ("good", "a", 1, 0.5, 0),
    ("good", "a", 2, 1, 0),
    ("cheap", "a", 1, 0.25, 0.25),
    ("bad", "a", 1, 0, 0.625),
    ("animal", "n", 1, 0, 0),
    ("worker", "n", 1, 0, 0),
    ("area", "n", 1, 0, 0),
    ("value", "n", 1, 0, 0),
    ("hen", "n", 1, 0, 0),
    ("egg", "n", 1, 0, 0),
]
_SENSE_IDS = {sense[:3]: sense_id for sense_id, sense in enumerate(_SENSES)}

# (noun, sense rank, ordered hypernyms). "hen" and "egg" form a cycle.
_HYPERNYMS = [
    ("pizza", 1, ["dish"]),
    ("sushi", 1, ["dish"]),
    ("ramen", 1, ["food"]),
    ("dish", 1, ["food"]),
    ("waiter", 1, ["animal", "worker"]),
    ("patio", 1, ["area"]),
    ("area", 1, ["value"]),
    ("table", 2, ["food"]),
    ("hen", 1, ["egg"]),
    ("egg", 1, ["hen"]),
]
_POS_TAGS = {
    "NN": "pizza sushi ramen dish food patio waiter price table hen",
    "JJ": "great good cheap takeout",
    "VB": "eat",
}

TABLES = {
    "lex_senses": [(*sense, sense_id) for sense, sense_id in _SENSE_IDS.items()],
    "lex_synsets": [
        (_SENSE_IDS[s[:3]], s[0], float(s[3]), float(s[4])) for s in _SENSES
    ],
    "lex_hypernyms": [
        (_SENSE_IDS[noun, "n", rank], _SENSE_IDS[parent, "n", 1], position)
        for noun, rank, parents in _HYPERNYMS
        for position, parent in enumerate(parents, 1)
    ],
    "lex_tags": [
        (lemma, tag) for tag, lemmas in _POS_TAGS.items() for lemma in lemmas.split()
    ],
    "lex_forms": [
        (1, "suffix", "n", "s", ""),
        (2, "suffix", "n", "shes", "sh"),
        (3, "suffix", "a", "er", ""),
        (4, "exception", "v", "ate", "nibble"),
        (5, "exception", "v", "ate", "eat"),
        (6, "exception", "n", "prices", "prix"),
    ],
    "stop_words": [
        (word,) for word in ("the", "was", "not", "no", "t", "wasn't", "egg")
    ],
}
