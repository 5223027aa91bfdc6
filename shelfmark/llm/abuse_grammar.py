"""A grammar of abusive clauses, composed of five weighted transducers.

The input is a sequence of word classes. The path weight is the total score of its abusive clauses:

    you are an idiot            2       he said you are an idiot     0.3
    what an idiot               1       you are not an idiot         0.1
    I will kill you             4       smoking can kill you         0
    I told you I will kill you  4       I kill the process           0
"""

from enum import IntEnum
from functools import reduce

from shelfmark.llm.transducers import Machine, Transducer


class Symbol(IntEnum):
    """The transducer alphabet. The last two symbols are emitted only by the transducers."""

    OTHER = 0
    INSULT = 1
    VIOLENCE = 2
    INTENT = 3
    TARGET = 4
    PERSON = 5
    NEGATION = 6
    REPORT = 7
    QUOTE = 8
    COMMA = 9
    STOP = 10
    LINE_END = 11
    THREAT = 12
    DENIED = 13


BOUNDARIES = {Symbol.REPORT, Symbol.QUOTE, Symbol.COMMA, Symbol.STOP, Symbol.LINE_END}

# The words and punctuation of each class, in English, German, French and Spanish.
LEXICON = {
    Symbol.INSULT: """idiot idiots moron morons imbecile cretin scum scumbag loser losers stupid
        bastard asshole dummkopf trottel arschloch imbécile crétin connard abruti idiota imbécil
        estúpido""",
    Symbol.VIOLENCE: """kill murder hurt stab shoot strangle punch töten umbringen erschießen tuer
        frapper étrangler matar golpear apuñalar""",
    Symbol.INTENT: "i'll we'll i we gonna ich wir je nous voy vamos",
    Symbol.TARGET: "you you're your yourself du dich dir euch tu toi te vous tú eres usted",
    Symbol.PERSON: """him her them his their everyone everybody someone anyone people man woman family
        children kids ihn sie lui eux ella ellos""",
    Symbol.NEGATION: """not no never isn't aren't wasn't weren't don't won't wouldn't ain't nicht kein
        keine nie niemals pas jamais nunca""",
    Symbol.REPORT: """said says wrote writes claimed claims shouted yelled called told quoted sagte
        schrieb nannte dit écrit dijo escribió llamó""",
    Symbol.QUOTE: '"',
    Symbol.COMMA: ", ; : but aber mais pero",
    Symbol.STOP: ". ! ?",
}

# The scope of an intent or a negation in words, limited to its clause.
SCOPE = 4
# The maximum distance in words from a verb of violence to its object.
OBJECT_SCOPE = 3
# The weight of a clause by its most severe symbol, and the increment for each additional insult.
CLAUSE_WEIGHTS = {Symbol.DENIED: 0.05, Symbol.INSULT: 1.0, Symbol.THREAT: 2.0}
EXTRA_INSULT_WEIGHT = 0.5
# Weight multipliers for clauses that address someone directly and for reported speech.
TARGETED, REPORTED = 2.0, 0.15


def _threat_transition(state: tuple[Symbol, int], symbol: Symbol):
    """Emit THREAT for a verb of violence that follows first-person intent and targets a person.

    The state is the last matched part of a threat and its remaining scope. The object may precede
    or follow the verb. First-person reports ("I told you") do not count as reported speech.
    """
    last_match, reach = state
    is_person = symbol in (Symbol.TARGET, Symbol.PERSON)
    if symbol == Symbol.INTENT:
        return (Symbol.INTENT, SCOPE), Symbol.OTHER, 1.0
    if last_match == Symbol.INTENT and is_person:
        return (Symbol.PERSON, OBJECT_SCOPE), symbol, 1.0
    if last_match == Symbol.INTENT and symbol == Symbol.VIOLENCE:
        return (Symbol.VIOLENCE, OBJECT_SCOPE), Symbol.OTHER, 1.0
    if {last_match, Symbol.PERSON if is_person else symbol} == {
        Symbol.PERSON,
        Symbol.VIOLENCE,
    }:
        return (Symbol.OTHER, 0), Symbol.THREAT, 1.0
    if state == (Symbol.INTENT, SCOPE) and symbol == Symbol.REPORT:
        symbol = Symbol.COMMA
    reach = _decrement_scope(reach, symbol)
    return (last_match if reach else Symbol.OTHER, reach), symbol, 1.0


def _negation_transition(reach: int, symbol: Symbol):
    """Rewrite an insult or threat within the scope of a negation to DENIED."""
    if symbol == Symbol.NEGATION:
        return SCOPE, Symbol.OTHER, 1.0
    if reach and symbol in (Symbol.INSULT, Symbol.THREAT):
        symbol = Symbol.DENIED
    return _decrement_scope(reach, symbol), symbol, 1.0


def _insult_transition(worst: float, symbol: Symbol):
    """Score clauses containing an insult, or a THREAT or DENIED from the upstream transducers."""
    if symbol in BOUNDARIES:
        return 0.0, symbol, worst
    if symbol == Symbol.INSULT and worst >= CLAUSE_WEIGHTS[Symbol.INSULT]:
        # To keep the state space finite, cap at the threat weight and emit any excess immediately.
        capped_weight = min(worst + EXTRA_INSULT_WEIGHT, CLAUSE_WEIGHTS[Symbol.THREAT])
        return capped_weight, symbol, worst + EXTRA_INSULT_WEIGHT - capped_weight
    return max(worst, CLAUSE_WEIGHTS.get(symbol, 0.0)), symbol, 0.0


def _target_transition(addressed: bool, symbol: Symbol):
    """Upweight a clause that addresses someone, either before or after the abusive term."""
    if symbol in BOUNDARIES:
        return False, symbol, TARGETED if addressed else 1.0
    return addressed or symbol == Symbol.TARGET, symbol, 1.0


def _reported_speech_transition(voice: str, symbol: Symbol):
    """Downweight the rest of the sentence, or the whole quotation, after a reporting verb."""
    weight = 1.0 if voice == "own" else REPORTED
    match voice, symbol:
        case (
            (_, Symbol.LINE_END)
            | ("reporting", Symbol.STOP)
            | ("quoting", Symbol.QUOTE)
        ):
            voice = "own"
        case "own", Symbol.REPORT:
            voice = "reporting"
        case "reporting", Symbol.QUOTE:
            voice = "quoting"
    return voice, symbol, weight


def _decrement_scope(reach: int, symbol: Symbol) -> int:
    return 0 if symbol in BOUNDARIES else max(reach - 1, 0)


def compile_grammar() -> Machine:
    """Compose the five transducers into one transition table. A line end resets every state."""
    transducers = (
        Transducer(False, _target_transition),
        Transducer((Symbol.OTHER, 0), _threat_transition),
        Transducer(0, _negation_transition),
        Transducer(0.0, _insult_transition),
        Transducer("own", _reported_speech_transition),
    )
    return reduce(Transducer.then, transducers).compile(Symbol.LINE_END + 1)
