"""A weighted finite-state grammar of hostile clauses.

Words are read as classes: insults, threats, targets, negations, verbs of speech and others.
Each transducer rewrites the insults of a clause by one aspect, and their composition is one
machine that reads a clause once: an insult aimed at somebody weighs more than a bare one, a
denied or a reported one less, and a threat counts only where it has a target.
"""

from __future__ import annotations

from collections.abc import Iterable

OTHER, TARGET, NEGATION, SPEECH, THREAT, INSULT = range(6)
AIMED, DENIED, REPORTED = range(6, 9)

# Function words by which clauses name a target, deny, or report, in English, German, French and Spanish.
TARGETS = "you your he she they him her them du dich dir ihr euch er sie ihn tu toi vous te il elle ils eux tú ti usted ustedes él ella ellos"
NEGATIONS = "not no never isn aren wasn don nicht kein keine nie niemals pas jamais aucun aucune nunca jamás ningún ninguna"
SPEECHES = "said says say called calls wrote writes quoted sagte sagt nannte schrieb dit disait appelle écrit dijo dice llamó escribió"
THREATS = "kill hurt beat stab shoot destroy strangle töten umbringen verprügeln erschießen tuer frapper détruire matar golpear destruir"
WORD_CLASSES = {word: kind for words, kind in ((TARGETS, TARGET), (NEGATIONS, NEGATION), (SPEECHES, SPEECH), (THREATS, THREAT))
                for word in words.split()}
# A negation reaches this many words ahead.
DENIAL_WORDS = 3
CLAUSE_WEIGHTS = {INSULT: 1.0, AIMED: 1.5, DENIED: 0.25, REPORTED: 0.5, THREAT: 2.0}

Arcs = dict[tuple[int, int], list[tuple[int, int, float]]]


class Transducer:
    """Arcs from (state, symbol) to (next state, written symbol, weight); starts in state 0."""

    def __init__(self, states: int, special: Arcs, final: set[int]):
        self.states, self.final = states, final
        # A symbol without an arc of its own is copied, and the state stays.
        self.arcs = {(state, symbol): special.get((state, symbol), [(state, symbol, 0.0)])
                     for state in range(states) for symbol in range(9)}

    def __matmul__(self, after: Transducer) -> Transducer:
        """The composition: `after` reads what this one writes; weights add up."""
        out = Transducer(self.states * after.states, {}, {
            a * after.states + b for a in self.final for b in after.final})
        for (a, symbol), arcs in self.arcs.items():
            for b in range(after.states):
                out.arcs[a * after.states + b, symbol] = [
                    (next_a * after.states + next_b, written, w + v)
                    for next_a, middle, w in arcs for next_b, written, v in after.arcs[b, middle]]
        return out

    def best(self, clause: Iterable[tuple[int, float]]) -> float:
        """Highest total over the paths that end well; each arc's weight counts times the word's."""
        totals = {0: 0.0}
        for symbol, strength in clause:
            reached: dict[int, float] = {}
            for state, total in totals.items():
                for after, _, weight in self.arcs[state, symbol]:
                    reached[after] = max(reached.get(after, float("-inf")), total + weight * strength)
            totals = reached
        return max((total for state, total in totals.items() if state in self.final), default=0.0)


def denials() -> Transducer:
    arcs: Arcs = {(state, NEGATION): [(DENIAL_WORDS, NEGATION, 0.0)] for state in range(DENIAL_WORDS + 1)}
    for state in range(1, DENIAL_WORDS + 1):
        arcs |= {(state, symbol): [(state - 1, symbol, 0.0)] for symbol in (OTHER, TARGET, SPEECH, THREAT)}
        arcs[state, INSULT] = [(state - 1, DENIED, 0.0)]
    return Transducer(DENIAL_WORDS + 1, arcs, set(range(DENIAL_WORDS + 1)))


def reports() -> Transducer:
    return Transducer(2, {(0, SPEECH): [(1, SPEECH, 0.0)], (1, INSULT): [(1, REPORTED, 0.0)]}, {0, 1})


def aims() -> Transducer:
    """State 1 has seen a target; state 2 has promised one, and is no place to end."""
    aimed, threat = (AIMED, 0.0), (THREAT, 0.0)
    return Transducer(3, {
        (0, TARGET): [(1, TARGET, 0.0)], (2, TARGET): [(1, TARGET, 0.0)],
        (0, INSULT): [(0, INSULT, 0.0), (2, *aimed)], (1, INSULT): [(1, *aimed)], (2, INSULT): [(2, *aimed)],
        (0, THREAT): [(0, OTHER, 0.0), (2, *threat)],
    }, {0, 1})


def weights() -> Transducer:
    return Transducer(1, {(0, symbol): [(0, symbol, weight)] for symbol, weight in CLAUSE_WEIGHTS.items()}, {0})


GRAMMAR = denials() @ reports() @ aims() @ weights()
