"""Synthetic PII training data with hard negatives, for use when no labelled data is available.

All values are randomly generated, not taken from real people. In the templates, ``#`` is a digit, ``N`` a digit
from 2 to 8, ``x`` a hexadecimal digit and ``W`` a word.
"""

import random
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tripstrata.llm.pii_candidates import LEARNED_KINDS, iban_remainder, luhn_remainder

SPANS_SCHEMA = "array<struct<kind: string, start: int, end: int>>"
ARROW_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})
)

# Common value formats and context prefixes for each PII kind.
_VALUE_TEMPLATES = {
    "loose_email": "W [at] W [dot] com|W.W(at)W.org|W at W dot net|W @ W.com|Wé.##@W#.W.com|öW@W.de|W{at}W{dot}fr"
    "|W.W@W.com|W## AT W DOT com|W[at]W.W.es",
    "ipv6": "2001:db8:xxxx:xxx:xxxx:xx:xxxx:xxxx|2001:db8:xxx::xx|fe80::xxxx:xxxx:xxx:xxxx|2axx:xxxx:xx::xxxx:x",
    "loose_card": "N###############|#### #### #### ####|N###-####-####-####|N###.####.####.####|3### ###### #####"
    "|################",
    "loose_phone": "(N##) N##-####|N##-N##-####|N##.N##.####|0N# ########|0N ## ## ## ##|0N.##.##.##.##|0N### ######"
    "|+1 (###) N##-####|+N# N## ### ###|+N# N#/#######|00N# N## #######|0N##/#######|1-N##-N##-####|+N##########",
    "ssn": "N#1-#N-###N|N#2 N# N###",
    "iban": "DE00##################|FR00#######################|ES00####################|GB00BARC##############",
}
_CONTEXT_PREFIXES = {
    "loose_email": "email|write to|contact:|E-Mail:|courriel|correo",
    "ipv6": "client|IP address|login from|host",
    "loose_card": "card|credit card number|Visa|Kreditkarte|carte|tarjeta:",
    "loose_phone": "call|phone:|Tel.|mobile number is|téléphone|fax|móvil|call me on",
    "ssn": "SSN|social security number|SSN:|taxpayer number",
    "iban": "IBAN|account|bank transfer to|Konto|cuenta",
}
# Formats that count as PII only when preceded by a context prefix.
_AMBIGUOUS_TEMPLATES = {
    "loose_phone": "N##N######|N##-####|0N#########|N## ### ###",
    "ssn": "N#1#N###N",
}

_HARD_NEGATIVE_TEMPLATES = (
    "20##-0N-1#|1#.0N.20##|0N/1#/20##|19## - 20##|19##-20##|20##-0N-2# 1#:3#:0#|# ### ###|##.###.###|###.###.###"
    "|#.########|####.####|##.######|978-#-###-#####-#|#######|########|#########|##########|############"
    "|1############|# ## ### # ## ####|## ## # ### ##|19## 20## 20##|#.##.###.####|xx:xx:xx:xx:xx:xx|W::W|0#:1#:2#"
    "|look at W.com|W at W.W|AB##############|xxxxxxxxxxxxxxxxxxxxxxxxxxxxxxxxxxxxxxxx"
    "|xxxxxxxx-xxxx-xxxx-xxxx-xxxxxxxxxxxx|a################f|########################|W_##########"
)
_NON_PII_PREFIXES = "order|invoice no.|tracking number|serial|ISBN|part|ticket|build|ref.|Bestellnummer|commande|pedido|SKU|id"
_UNITS = "bytes|USD|€|people|km|rows"
_PUNCTUATION = ("", "", "", "", ".", ",", "!!", "***", ";", "\n")


def generate_synthetic_examples(
    spark: SparkSession, count: int = 2500, seed: int = 0
) -> DataFrame:
    """Generate ``count`` rows of ``text`` with labelled PII ``spans``. Output is deterministic for a given seed."""

    def generate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            passages = [
                _generate_passage(random.Random(f"{seed}/{row_id}"))
                for row_id in batch["id"].to_pylist()
            ]
            texts, spans = zip(*passages, strict=True)
            yield pa.record_batch(
                {"text": pa.array(texts), "spans": pa.array(spans, ARROW_SPANS_TYPE)}
            )

    return spark.range(count).mapInArrow(
        generate_batches, f"text string, spans {SPANS_SCHEMA}"
    )


def _generate_passage(rng: random.Random) -> tuple[str, list[tuple[str, int, int]]]:
    text, spans = "", []
    for _ in range(4):
        kind = rng.choices(LEARNED_KINDS, (2, 1, 3, 5, 1, 1))[0]
        prefix, value, is_pii = _generate_mention(rng, kind)
        # Cover cases where a PII value directly follows another PII value or an unrelated number.
        allow_adjacent = is_pii and not prefix
        if not (allow_adjacent and spans and spans[-1][2] == len(text) - 1):
            text += "".join(
                _word(rng) + " " for _ in range(rng.randint(3 * bool(text), 9))
            )
            if allow_adjacent and rng.random() < 0.1:
                prefix = _fill(rng, "##|W ####|W ###.##.#.##")
        text += f"{prefix} ".lstrip()
        if is_pii:
            spans.append((kind, len(text), len(text) + len(value)))
        text += value + rng.choice(_PUNCTUATION) + " "
    return text[:-1], spans


def _generate_mention(rng: random.Random, kind: str) -> tuple[str, str, bool]:
    """Return ``(prefix, value, is_pii)`` for a random positive or negative example of ``kind``."""
    pii_prefix, non_pii_prefix = (
        rng.choice(choices.split("|"))
        for choices in (_CONTEXT_PREFIXES[kind], _NON_PII_PREFIXES)
    )
    random_value = rng.random()
    if random_value < 0.36:
        unit = " " + rng.choice(_UNITS.split("|")) if random_value < 0.04 else ""
        return (
            rng.choice(["", "", non_pii_prefix]),
            _fill(rng, _HARD_NEGATIVE_TEMPLATES) + unit,
            False,
        )
    if random_value < 0.48 and kind in ("loose_card", "loose_phone", "ssn"):
        return non_pii_prefix, _fill(rng, _VALUE_TEMPLATES[kind]).lstrip("+"), False
    if random_value < 0.58 and kind in _AMBIGUOUS_TEMPLATES:
        return pii_prefix, _fill(rng, _AMBIGUOUS_TEMPLATES[kind]), True
    return (
        rng.choice(["", pii_prefix]),
        _with_check_digits(rng, kind, _fill(rng, _VALUE_TEMPLATES[kind])),
        True,
    )


def _with_check_digits(rng: random.Random, kind: str, value: str) -> str:
    """Set valid check digits on all IBANs and half of the card numbers.

    The other card numbers are left unchanged because a mistyped number is nearly as sensitive as a valid one.
    """
    if kind == "iban":
        value = f"{value[:2]}{98 - iban_remainder(value):02}{value[4:]}"
        return rng.choice([value, " ".join(re.findall(".{1,4}", value))])
    if kind == "loose_card" and rng.random() < 0.5:
        return value[:-1] + str(
            -luhn_remainder(re.sub(r"\D", "", value)[:-1] + "0") % 10
        )
    return value


def _fill(rng: random.Random, templates: str) -> str:
    alphabets = {"#": "0123456789", "N": "2345678", "x": "0123456789abcdef"}
    template = rng.choice(templates.split("|"))
    return "".join(
        _word(rng) if symbol == "W" else rng.choice(alphabets.get(symbol, symbol))
        for symbol in template
    )


def _word(rng: random.Random) -> str:
    return "".join(
        rng.choice("bdgklnsz") + rng.choice("aeiou") for _ in range(rng.randint(1, 4))
    )
