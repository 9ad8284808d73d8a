"""Bureau pulls with their phone numbers replaced, so that the feed can be shared."""

from __future__ import annotations

import hashlib
import hmac
import json
import secrets
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskfold.operators.bureau import MASKED_NUMBER, parse_payload

HISTORY, PERSON = "telephonehistory", "personaldetailssummary"
#: Keys that hold a phone number, in the entries of the telephone history and in the personal details.
NUMBER_KEYS = {HISTORY: ("hometelephonenumber", "mobiletelephonenumber", "worktelephonenumber"), PERSON: ("cellularno",)}
#: Stands around a JSON number while its document is rewritten, to keep its spelling.
RAW = "\x01#\x02"


def anonymize_pulls(pulls: DataFrame, secret: str | None = None) -> DataFrame:
    """Replace every phone number in the payloads of bureau pulls; all else in a report stays as it is.

    A number becomes a keyed digest of itself: equal numbers get equal replacements in all fields and pulls, and without the
    secret nobody can find a number by trying all of them.  Pulls replaced with the same secret can be joined on their numbers;
    without one a random secret is made for this call and forgotten.  Null, empty and masked numbers stay.

    A payload that is not a report becomes null, since numbers could hide anywhere in it.  Repeated rows are kept.
    """
    key = (secret or secrets.token_hex(32)).encode()
    columns = ["pull_id", "application_id", "pulled_at"]
    reports = parse_payload(pulls).select(*columns, F.when(F.col("is_report"), F.col("payload")).alias("payload"))

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [None if x is None else without_numbers(x, key) for x in batch.column("payload").to_pylist()]
            yield batch.set_column(3, batch.schema.field("payload"), pa.array(texts, batch.schema.field("payload").type))

    return reports.mapInArrow(rewrite, reports.schema)


def without_numbers(payload: str, key: bytes) -> str:
    """The JSON text of a report with its phone numbers replaced.  Other numbers keep their spelling."""
    raw = lambda text: RAW + text + RAW
    document = json.loads(payload, parse_int=raw, parse_float=raw, parse_constant=raw)
    report = (document[0] if isinstance(document, list) else document)["data"]["consumerfullcredit"]
    for section, names in NUMBER_KEYS.items():
        if section in report:
            report[section] = _replaced(report[section], names, key)
    mark = json.dumps(RAW)[1:-1]
    return json.dumps(document).replace(f'"{mark}', "").replace(f'{mark}"', "")


def _replaced(section: object, names: tuple[str, ...], key: bytes) -> object:
    """A section, or each entry of a list of them, with the named values replaced."""
    if isinstance(section, list):
        return [_replaced(x, names, key) for x in section]
    if isinstance(section, str) and section.strip()[:1] in ("[", "{"):  # a history can come as JSON within text
        try:
            return json.dumps(_replaced(json.loads(section), names, key))
        except json.JSONDecodeError:
            return section
    if not isinstance(section, dict):
        return section
    return {k: _replacement(v, key) if k in names else v for k, v in section.items()}


def _replacement(number: object, key: bytes) -> object:
    if number is None or number in ("", MASKED_NUMBER):
        return number
    text = number.replace(RAW, "") if isinstance(number, str) else json.dumps(number)
    return hmac.new(key, text.encode("utf-8", "surrogatepass"), hashlib.sha256).hexdigest()[:32]
