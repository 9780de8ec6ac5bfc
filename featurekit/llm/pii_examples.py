"""Synthetic training data for the PII tagger, for teams without annotated data of their own.

Synthetic names, addresses and numbers are inserted into background text along with hard negatives
that resemble PII. A name is introduced once and then repeated without a cue. Other capitalised
words repeat too, so the model has to use the skip edges between mentions to distinguish them.
"""

from __future__ import annotations

import random
import string
from collections.abc import Iterator, Sequence

from featurekit.llm.spans import Span

Example = tuple[str, Sequence[Span]]

# Cue phrases that precede PII, in English, German, French and Spanish.
CUES = {
    "name": (
        "Mr. ",
        "Mrs. ",
        "Ms. ",
        "Dr. ",
        "Prof. ",
        "Dear ",
        "Name: ",
        "My name is ",
        "my name is ",
        "signed by ",
        "please contact ",
        "Regards, ",
        "Herr ",
        "Frau ",
        "mein Name ist ",
        "Monsieur ",
        "Madame ",
        "je m'appelle ",
        "Señor ",
        "Señora ",
        "me llamo ",
    ),
    "address": (
        "lives at ",
        "Address: ",
        "ship to ",
        "wohnhaft in ",
        "Adresse : ",
        "domicilio: ",
    ),
    "local_phone": (
        "call ",
        "Phone: ",
        "Tel. ",
        "mobile ",
        "Telefon ",
        "téléphone ",
        "teléfono ",
    ),
    "account": (
        "account number ",
        "SSN ",
        "passport no. ",
        "IBAN ",
        "Konto ",
        "card number ",
    ),
    "birth_date": (
        "born on ",
        "date of birth: ",
        "DOB ",
        "geboren am ",
        "né le ",
        "nacido el ",
    ),
}

# Format placeholders: # is a digit, ^ an uppercase letter, ~ a hex digit and @ a capitalised word.
_CUE_DEPENDENT_FORMATS = {
    "address": ("@straße ##, ##### @", "Calle @ ##, ##### @", "## Rue @, ##### @"),
    "local_phone": (
        "###-####",
        "0### #######",
        "0# ## ## ## ##",
        "### ### ###",
        "##########",
    ),
    "account": ("#########", "^########", "##########"),
    "birth_date": (
        "1#.0#.19##",
        "0#/2#/19##",
        "19##-0#-1#",
        "2# March 19##",
        "June 1#, 19##",
    ),
}
_UNAMBIGUOUS_FORMATS = {
    "address": (
        "## @ Street",
        "### @ Road",
        "#### @ Avenue",
        "# @ Lane",
        "## @ Street, @ #####",
    ),
    "local_phone": ("(###) ###-####", "###-###-####", "###.###.####"),
    "account": (
        "###-##-####",
        "#### #### #### ####",
        "################",
        "^^####################",
    ),
}
_NON_PII_FORMATS = (
    "#",
    "##",
    "###",
    "19##",
    "in 20##",
    "#.#",
    "Version #.#.##",
    "##,###",
    "$##.##",
    "##%",
    "19##-20##",
    "pages ##-###",
    "20##-0#-1#",
    "1#.0#.20##",
    "on 2# March 20##",
    "1#:##",
    "## @",
    "@ ##",
    "#########",
    "order ##########",
    "^^ ^^-^^ #.#",
    "##.###.##.###",
    "~" * 18,
    "~" * 40,
    "^^^^#^^##^^^#^^^^#^^",
    "## ### ## ###",
    "@ @ @",
    "the @ @",
    "is @",
    "by @",
)
_GIVEN_NAMES = (
    "Alice",
    "Anna",
    "Carlos",
    "Carmen",
    "David",
    "Emma",
    "James",
    "Jane",
    "John",
    "José",
    "Julia",
    "Klaus",
    "Laura",
    "Maria",
    "Marie",
    "Mary",
    "Michael",
    "Peter",
    "Pierre",
    "Robert",
    "Sarah",
)
_PLAIN_PROSE = (
    "The report was sent to the board on Monday, and it is still being read there.",
    "We met in the morning. Later that day they said that the work had been done well.",
    "After a short break the talk went on. Nobody has asked for more time so far.",
    "It is known for its old bridge, which was built by the town. Many people come to see it.",
)


def generate_synthetic_examples(
    corpus: Sequence[str] = (), count: int = 1500, seed: int = 0
) -> list[Example]:
    """Generate ``count`` texts with their spans. ``corpus`` holds PII-free background text."""
    rng, examples = random.Random(seed), []
    sources = [
        [line.split() for line in lines]
        for lines in (_PLAIN_PROSE, corpus, corpus)
        if lines
    ]
    for _ in range(count):
        text, spans = "", []
        entities = list(_sample_entities(rng))
        for cue, value, kind in rng.sample(entities, len(entities)):
            words = rng.choice(rng.choice(sources))
            start = rng.choice([0, rng.randrange(len(words) + 1)])
            text += " ".join(
                [*words[start : start + rng.randint(2 if text else 0, 14)], cue]
            )
            if kind:
                spans.append(Span(kind, len(text), len(text) + len(value)))
            text += value + rng.choice([" ", " ", " ", ", ", ". ", ".\n"])
        examples.append((text, spans))
    return examples


def _sample_entities(rng: random.Random) -> Iterator[tuple[str, str, str | None]]:
    """Yield ``(cue, value, kind)`` for each entity in one example. Negatives have kind ``None``."""
    for kind, mean_repeats in (("name", 2.5), (None, 4), (None, 0.5)):
        given_name = _random_word(rng)
        surname = _random_word(rng)
        cue = rng.choice(CUES["name"]) if kind else ""
        if kind and rng.random() < 0.3:
            yield rng.choice(
                ["", "", cue]
            ), f"{rng.choice(_GIVEN_NAMES)} {surname}", kind
        else:
            yield cue, rng.choice([surname, f"{given_name} {surname}"]), kind
        for _ in range(int(rng.expovariate(1 / mean_repeats))):
            yield "", rng.choice([surname] * 4 + [surname.upper(), f"{surname}s"]), kind
    kind = rng.choice(list(_CUE_DEPENDENT_FORMATS))
    formats = _CUE_DEPENDENT_FORMATS[kind] + _UNAMBIGUOUS_FORMATS.get(kind, ())
    yield rng.choice(CUES[kind]), _fill_random_format(rng, formats), kind
    kind = rng.choice(list(_UNAMBIGUOUS_FORMATS))
    yield "", _fill_random_format(rng, _UNAMBIGUOUS_FORMATS[kind]), kind
    for _ in range(3):
        yield "", _fill_random_format(rng, _NON_PII_FORMATS), None
    heading = _fill_random_format(
        rng, [" ".join("@" * (1 + int(rng.expovariate(1 / 6))))]
    )
    yield "", rng.choice([heading, heading.upper()]), None


def _fill_random_format(rng: random.Random, formats: Sequence[str]) -> str:
    alphabets = {
        "#": string.digits,
        "^": string.ascii_uppercase,
        "~": string.hexdigits[:16],
    }
    return "".join(
        _random_word(rng) if char == "@" else rng.choice(alphabets.get(char, char))
        for char in rng.choice(formats)
    )


def _random_word(rng: random.Random) -> str:
    letters = ("bcdfghklmnprstvwz", "aeiou")
    return "".join(rng.choice(letters[i % 2]) for i in range(rng.randint(3, 9))).title()
