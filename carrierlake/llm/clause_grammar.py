"""A weighted grammar of abusive clauses, built by composing small transducers.

A transducer reads the word classes of a clause from left to right and writes a class for
each; it remembers only how many words ago it met what it waits for. One rule each
handles negation, reported speech, threats and insults aimed at somebody. Their
composition reads a clause once and applies all rules in turn.
"""

from __future__ import annotations

from functools import cache

import numpy as np

# Word classes; those of the second line are only written, by the rules below.
(OTHER, INSULT, HARM, TARGET, NOT, SAID, WILL,
 MILD, AIMED, VOWED, AIMING, THREAT) = range(12)
CLASSES = 12

# What a written class adds to the weight of the clause; an insult adds its own weight to it.
CLASS_WEIGHTS = {INSULT: 0.0, AIMED: 1.0, MILD: -3.0, AIMING: 1.0, THREAT: 8.0}

# Function words of English, German, Spanish and French by class.
WORDS = {
    TARGET: "you your yours yourself yourselves du dich dir dein euch ihr tú ti usted ustedes vosotros toi vous votre",
    NOT: "not no never isn aren wasn don doesn didn won cannot nicht nie kein keine nunca jamás pas jamais aucun",
    SAID: "said says saying called calls wrote writes quoted sagte nannte schrieb dijo llamó escribió dit appelé écrit",
    WILL: "will ll gonna going shall werde werden voy vamos vais allons",
    HARM: "kill hurt murder stab shoot strangle destroy töten umbringen erschießen matar matarte golpear tuer frapper égorger",
}
# Insults known before any label is seen. Labels add others and correct their weights.
INSULTS = ("idiot moron imbecile stupid dumb fool loser clown jerk freak scum trash garbage vermin worthless pathetic "
           "disgusting ugly bastard bitch asshole dummkopf trottel arschloch abschaum wertlos hässlich estúpido imbécil "
           "basura asqueroso cabrón connard crétin abruti ordure dégueulasse")
CLASS_OF = {word.encode(): kind for kind, words in WORDS.items() for word in words.split()}


class Transducer:
    """``follow[state, read class]`` is the next state, ``write[state, read class]`` the class written."""

    def __init__(self, follow: np.ndarray, write: np.ndarray):
        self.follow = follow
        self.write = write

    def then(self, other: Transducer) -> Transducer:
        """The transducer that feeds what this one writes to ``other``."""
        ours, theirs = len(self.follow), len(other.follow)
        first = np.repeat(np.arange(ours), theirs)
        second = np.tile(np.arange(theirs), ours)
        passed = self.write[first]
        return Transducer(self.follow[first] * theirs + other.follow[second[:, None], passed],
                          other.write[second[:, None], passed])


def after(trigger: int, reach: int, changes: dict[int, int]) -> Transducer:
    """Change the given classes in the ``reach`` words that follow a word of class ``trigger``."""
    left = np.arange(reach + 1)
    follow = np.repeat(np.maximum(left - 1, 0)[:, None], CLASSES, axis=1)
    follow[:, trigger] = reach
    write = np.tile(np.arange(CLASSES), (reach + 1, 1))
    for read, written in changes.items():
        write[1:, read] = written
    return Transducer(follow, write)


@cache
def grammar() -> Transducer:
    """All rules in turn: "not an idiot", "he called her an idiot", "will hurt you", "you idiot", "idiot like you"."""
    rules = [after(SAID, 6, {INSULT: MILD, HARM: OTHER}), after(NOT, 3, {INSULT: MILD, HARM: OTHER}),
             after(WILL, 3, {HARM: VOWED}), after(VOWED, 3, {TARGET: THREAT}),
             after(TARGET, 4, {INSULT: AIMED}), after(INSULT, 2, {TARGET: AIMING})]
    whole = rules[0]
    for rule in rules[1:]:
        whole = whole.then(rule)
    return whole


def clause_weight(words: list[bytes], insults: dict[int, float]) -> float:
    """The weight of one clause; ``insults`` gives the weight of the words that may be insults by their place."""
    rules, state, total = grammar(), 0, 0.0
    follow, write = rules.follow, rules.write
    for k, word in enumerate(words):
        weight = insults.get(k, 0.0)
        kind = CLASS_OF.get(word, INSULT if weight > 0 else OTHER)
        written = int(write[state, kind])
        state = int(follow[state, kind])
        if kind == INSULT:
            total += max(weight + CLASS_WEIGHTS[written], 0.0)
        elif written != kind:
            total += CLASS_WEIGHTS.get(written, 0.0)
    return total
