"""Detect verbal attacks in clauses by composing five finite-state transducers over word classes.

Each accepting path marks one token of the clause as the attack. The path weight is higher if the attack has a target,
and much lower if it is negated or appears in reported speech.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Sized
from functools import reduce

import ahocorasick

from batchgauge.llm.toxicity.transducer import ANY, Arc, MarkScorer, Transducer

# English words grouped by their role in an attack.
WORD_CLASSES = {
    "violence": "kill murder stab shoot strangle lynch torture behead punch slap hurt beat burn hang destroy",
    "intent": "will shall gonna going want wanna should i'll we'll i'd let's go",
    "target": """you you're your yourself yourselves u he he's him his she she's her they they're them their
        people women men""",
    "negator": """not never no nobody neither nor hardly don't doesn't didn't isn't aren't wasn't weren't ain't won't
        wouldn't shouldn't can't cannot""",
    "report": """said says wrote writes told called claimed claims shouted yelled posted tweeted reported alleged
        accused quoted according""",
    "contrast": "but yet however although though",
    "filler": """a an the to am is are was were be been such so very really just total complete utter absolute all
        ever even those these think believe call""",
    "quote": '" “ ” „ « »',
}

# Common English insults, used to seed the lexicon before training.
INSULTS = """idiot idiots idiotic moron morons imbecile cretin stupid dumb dumbass loser losers pathetic worthless
    disgusting scum scumbag trash filth vermin clown jerk bastard asshole bitch""".split()

# A term with this suffix is a stem, which matches any strictly longer word that starts with it.
STEM_WILDCARD = "*"
WORD_PATTERN = r"[^\W_]+"

# Unquoted reported speech ends at the first unclassified word more than this many tokens after the reporting verb.
REPORTED_SPEECH_WINDOW = 60

_INSULT_FST = Transducer(
    [Arc(0, ANY, 0), Arc(0, "insult", 0), Arc(0, "insult", 0, "slur")], final=[0]
)

_THREAT_FST = Transducer(
    [
        Arc("idle", ANY, "idle"),
        Arc("idle", "intent", "resolved"),
        Arc("idle", "violence", "idle"),
        Arc("idle", "violence", "idle", "threat", 0.4),
        Arc("resolved", ANY, "idle"),
        *(
            Arc("resolved", symbol, "resolved")
            for symbol in ("intent", "filler", "negator")
        ),
        Arc("resolved", "violence", "idle"),
        Arc("resolved", "violence", "idle", "threat"),
    ],
    final=["idle", "resolved"],
)

# Accepts paths with exactly one slur or threat and marks it as the attack. A threat requires a target.
_TARGET_FST = Transducer(
    [
        Arc("nobody", ANY, "nobody"),
        Arc("nobody", "target", "somebody"),
        Arc("nobody", "slur", "may aim", "attack"),
        Arc("nobody", "threat", "must aim", "attack"),
        Arc("somebody", ANY, "nobody"),
        *(
            Arc("somebody", symbol, "somebody")
            for symbol in ("target", "filler", "negator", "insult")
        ),
        Arc("somebody", "slur", "done", "attack", 1.5),
        Arc("somebody", "threat", "must aim", "attack"),
        Arc("may aim", ANY, "done"),
        Arc("may aim", "insult", "may aim"),
        Arc("may aim", "target", "done", weight=1.5),
        Arc("must aim", "filler", "must aim"),
        Arc("must aim", "target", "done", weight=1.5),
        Arc("done", ANY, "done"),
        *(
            Arc(state, symbol, state, weight=0)
            for state in ("may aim", "done")
            for symbol in ("slur", "threat")
        ),
    ],
    final=["may aim", "done"],
)

_NEGATION_FST = Transducer(
    [
        Arc("stated", ANY, "stated"),
        Arc("stated", "negator", "denied"),
        Arc("denied", ANY, "stated"),
        *(
            Arc("denied", symbol, "denied")
            for symbol in ("filler", "target", "intent", "insult", "report")
        ),
        Arc("denied", "attack", "denied", weight=0.1),
    ],
    final=["stated", "denied"],
)

_REPORTED_SPEECH_FST = Transducer(
    [
        Arc("own", ANY, "own"),
        Arc("own", "report", "reported"),
        Arc("own", "quote", "quoted"),
        Arc("reported", ANY, "reported"),
        Arc("reported", "contrast", "own"),
        Arc("reported", "remote word", "own"),
        Arc("reported", "quote", "quoted"),
        Arc("reported", "attack", "reported", weight=0.2),
        Arc("quoted", ANY, "quoted"),
        Arc("quoted", "quote", "own"),
        Arc("quoted", "attack", "quoted", weight=0.2),
    ],
    final=["own", "reported", "quoted"],
)

_CLAUSE_PATTERN = re.compile(r"[^.!?;\n]+")
_QUOTE_CHARS = WORD_CLASSES["quote"].replace(" ", "")
_TOKEN_PATTERN = re.compile(
    rf"{WORD_PATTERN}(?:'(?:t|s|d|m|ll|re|ve)\b)?|[{_QUOTE_CHARS}]"
)
_QUOTATION_PATTERN = re.compile(
    rf"[{_QUOTE_CHARS}](?:[^{_QUOTE_CHARS}\n]++|\n(?![ \t\r]*\n))*+[{_QUOTE_CHARS}]"
)


class Grammar:
    """Detects attacks that use a lexicon's terms. Matched words outside `WORD_CLASSES` are treated as insults."""

    def __init__(self, terms: Iterable[str]) -> None:
        self._classes = {
            word: name for name, words in WORD_CLASSES.items() for word in words.split()
        }
        alphabet = ["word", "remote word", "insult", *WORD_CLASSES]
        cascade = (
            _INSULT_FST,
            _THREAT_FST,
            _TARGET_FST,
            _NEGATION_FST,
            _REPORTED_SPEECH_FST,
        )
        self._marker = MarkScorer(
            reduce(lambda acc, fst: acc.compose(fst, alphabet), cascade), "attack"
        )
        self._lexicon = ahocorasick.Automaton()
        for term in terms:
            keyword = term.removesuffix(STEM_WILDCARD)
            self._lexicon.add_word(
                keyword, (len(keyword), *self._lexicon.get(keyword, (0,))[1:], term)
            )
        self._lexicon.make_automaton()

    def attacks(self, text: str) -> Iterator[tuple[str, Counter[str]]]:
        """Yield each lowercased clause that contains an attack, along with the grammar weight of each of its terms.

        Clauses are never truncated. A quotation spans multiple clauses only if it is closed within the same
        paragraph, so an unmatched quotation mark cannot down-weight the rest of the text.
        """
        text = text.lower().replace("’", "'")
        terms_by_position = self._terms_by_position(text)
        if not (positions := sorted(terms_by_position)):
            return
        quote_positions = [
            pos
            for match in _QUOTATION_PATTERN.finditer(text)
            for pos in (match.start(), match.end() - 1)
        ]
        for clause in _CLAUSE_PATTERN.finditer(text):
            if bisect_left(positions, clause.start()) == bisect_left(
                positions, clause.end()
            ):
                continue
            tokens = list(_TOKEN_PATTERN.finditer(text, *clause.span()))
            terms = [terms_by_position.get(token.start(), ()) for token in tokens]
            symbols = list(self._symbols(tokens, terms))
            quote_prefix = ["quote"] * (
                bisect_left(quote_positions, clause.start()) % 2
            )
            term_weights = Counter()
            for token_terms, weight in zip(
                terms, self._marker.weights(quote_prefix + symbols)[len(quote_prefix) :]
            ):
                for term in token_terms if weight else ():
                    term_weights[term] += weight
            if term_weights:
                yield text[tokens[0].start() : tokens[-1].end()], term_weights

    def _symbols(
        self, tokens: Iterable[re.Match], terms: Iterable[Sized]
    ) -> Iterator[str]:
        window_end = -1
        for i, (token, token_terms) in enumerate(zip(tokens, terms)):
            symbol = self._classes.get(
                token[0],
                (
                    "insult"
                    if token_terms
                    else "word" if i <= window_end else "remote word"
                ),
            )
            if symbol == "report":
                window_end = i + REPORTED_SPEECH_WINDOW
            yield symbol

    def _terms_by_position(self, text: str) -> dict[int, list[str]]:
        matches = defaultdict(list)
        for end_index, (length, *terms) in (
            self._lexicon.iter(text) if len(self._lexicon) else ()
        ):
            start = end_index + 1 - length
            if not text[start - 1 : start].isalnum():
                for term in terms:
                    if (
                        term.endswith(STEM_WILDCARD)
                        == text[end_index + 1 : end_index + 2].isalnum()
                    ):
                        matches[start].append(term)
        return matches
