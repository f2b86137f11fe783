"""Generate training examples for an unlabelled corpus by injecting synthetic PII into its texts.

Each entity is introduced once with a context cue and then mentioned without one, so the model must use skip edges
to label the repeats. Hard negatives have the same formats but no PII cue, so the model does not learn to flag a
token from capital letters or digits alone.
"""

import random
import string
from collections.abc import Iterator, Sequence

from tickloom.llm.pii_patterns import Span

Example = tuple[str, list[Span]]
# (text segment, PII kind) pairs; the kind is None for unlabelled segments.
_Mention = list[tuple[str, str | None]]

# Context cues that precede names, secrets, personal numbers and non-PII values of the same formats.
_NAME_CUES = [
    *[
        "Mr. ",
        "Mr ",
        "Mrs. ",
        "Ms. ",
        "Mx. ",
        "Dr. ",
        "Dr ",
        "Prof. ",
        "Dear ",
        "my name is ",
        "Name: ",
        "signed by ",
    ],
    *[
        "Regards, ",
        "Sincerely, ",
        "patient ",
        "Herr ",
        "Frau ",
        "Monsieur ",
        "Madame ",
        "Señor ",
        "Señora ",
    ],
]
_SECRET_CUES = [
    "password",
    "passwd",
    "pwd",
    "token",
    "secret",
    "api_key",
    "apikey",
    "access_key",
    "secret_key",
]
_ASSIGNMENTS = [
    ("=", ""),
    (": ", ""),
    (" = ", ""),
    (' = "', '"'),
    ('="', '"'),
    (" = '", "'"),
    ('": "', '"'),
]
_NUMBER_CUES = [
    "call ",
    "phone: ",
    "tel. ",
    "mobile ",
    "fax ",
    "SSN ",
    "account ",
    "passport ",
]
_ALL_CUES = _NAME_CUES + _SECRET_CUES + _NUMBER_CUES
_NUMBER_FORMATS = [
    "###-###-####",
    "###.###.####",
    "### ### ####",
    "###-##-####",
    "#########",
    "###-####",
]
_NON_PII_CUES = [
    "",
    "",
    "",
    "in ",
    "the ",
    "see ",
    "Note: ",
    "id=",
    "type = ",
    'mode="',
    "version ",
    "order ",
]
_NON_PII_NUMBER_FORMATS = [
    "####",
    "####-##-##",
    "#.#",
    "##.##",
    "#,###",
    "###",
    "######",
    "#" * 9,
    "#" * 16,
    "### ###",
]
_REPEAT_COUNTS = [0, 0, 0, 1, 1, 2, 3, 7]


def _random_name(rng: random.Random) -> str:
    return "".join(
        rng.choice("bcdfghjklmnprstvwz") + rng.choice("aeiou")
        for _ in range(rng.randint(2, 4))
    ).title()


def _random_secret(rng: random.Random) -> str:
    charset = rng.choice(
        [
            "0123456789abcdef",
            string.ascii_letters + string.digits,
            string.ascii_lowercase + "123",
        ]
    )
    return "".join(rng.choices(charset, k=rng.choice([7, 9, 12, 18, 32, 40])))


def _random_digits(rng: random.Random, template: str) -> str:
    return "".join(
        rng.choice(string.digits) if char == "#" else char for char in template
    )


def _generate_person_mentions(rng: random.Random) -> list[_Mention]:
    first, last = _random_name(rng), _random_name(rng)
    if rng.random() < 0.2:
        first_mention = [(f"{first}.{last}@example.org".lower(), None)]
        name = f"{first} {last}"
    else:
        name = rng.choice(
            [
                last,
                f"{first} {last}",
                f"{first} {last}",
                f"{first}-{_random_name(rng)} {last}",
            ]
        )
        first_mention = [(rng.choice(_NAME_CUES), None), (name, "name")]
    variants = [name, last, name.split()[0], last + "s" * (len(last) > 4)]
    return [
        first_mention,
        *(
            [(variant, "name")]
            for variant in rng.choices(variants, k=rng.choice(_REPEAT_COUNTS))
        ),
    ]


def _generate_credential_mentions(rng: random.Random) -> list[_Mention]:
    (prefix, suffix), value = rng.choice(_ASSIGNMENTS), (_random_secret(rng), "secret")
    return [
        [(rng.choice(_SECRET_CUES) + prefix, None), value, (suffix, None)],
        *[[value]] * rng.randint(0, 1),
    ]


def _generate_number_mentions(rng: random.Random) -> list[_Mention]:
    if rng.random() < 0.3:
        local = _random_digits(rng, "###-####")
        return [
            [(_random_digits(rng, "+# (###) ") + local, None)],
            [(rng.choice([local, local[4:]]), "number")],
        ]
    value = (_random_digits(rng, rng.choice(_NUMBER_FORMATS)), "number")
    return [[(rng.choice(_NUMBER_CUES), None), value], *[[value]] * rng.randint(0, 1)]


def _generate_negative_mentions(rng: random.Random) -> list[_Mention]:
    candidates = [
        _random_name(rng),
        f"{_random_name(rng)} {_random_name(rng)}",
        _random_secret(rng),
        _random_digits(rng, rng.choice(_NON_PII_NUMBER_FORMATS)),
    ]
    value = rng.choice([*candidates, _random_name(rng).upper()])
    num_mentions = 1 + rng.choice(_REPEAT_COUNTS)
    if rng.random() < 0.1:
        return [[(" ".join([value] * 3 * num_mentions), None)]]
    return [[(rng.choice(_NON_PII_CUES) + value, None)] for _ in range(num_mentions)]


def generate_synthetic_examples(
    base_texts: Sequence[str], count: int, seed: int = 0
) -> Iterator[Example]:
    """Yield ``count`` annotated examples, cycling through ``base_texts`` and inserting mentions between their words.

    Texts that already contain a cue are skipped because they may contain unlabelled PII.
    """
    rng = random.Random(seed)
    base_texts = [
        text for text in base_texts if not any(cue in text for cue in _ALL_CUES)
    ]
    for i in range(count):
        base_text = base_texts[i % len(base_texts)] if base_texts else ""
        mentions = [[(word, None)] for word in base_text.split(" ")]
        for generate in (
            _generate_person_mentions,
            rng.choice([_generate_credential_mentions, _generate_number_mentions]),
            *[_generate_negative_mentions] * 5,
        ):
            for mention in generate(rng):
                prefix = rng.choice(["", "", "so. "])
                suffix = rng.choice(["", "", ",", ".", " and"])
                mentions.insert(
                    rng.randint(0, len(mentions)),
                    [(prefix, None), *mention, (suffix, None)],
                )
        text, spans = "", []
        for mention in mentions:
            for segment, kind in mention:
                if kind:
                    spans.append(Span(kind, len(text), len(text) + len(segment)))
                text += segment
            text += " "
        yield text, spans
