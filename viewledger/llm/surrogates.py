"""PII pseudonymisation with keyed surrogates, using only built-in Spark functions.

An *entity* is a kind and a normalised value, such as the digits of a phone number. Its surrogate is
derived from a secret key and preserves the kind, script, gender and format. The *vault* maps each
entity in the corpus to one surrogate, so all mentions are replaced consistently. Collision checks
ensure that distinct entities get distinct surrogates.
"""

import hashlib
import hmac
from functools import reduce
from itertools import chain

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_sort,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    conv,
    isnull,
    left,
    length,
    lit,
    lower,
    lpad,
    monotonically_increasing_id,
    overlay,
    pmod,
    posexplode,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_instr,
    regexp_like,
    regexp_replace,
    regexp_substr,
    repeat,
    reverse,
    row_number,
    sha2,
    size,
    split,
    str_to_map,
    struct,
    substr,
    transform,
    translate,
    upper,
    when,
    xxhash64,
    zip_with,
)

from viewledger.functions.evaluation import evaluate_once
from viewledger.llm import personal_data as patterns
from viewledger.llm.storage import materialise
from viewledger.workspace import materialize

# Classes of interchangeable characters: digits, then the vowels and consonants of each script.
_ALPHABETS = (
    "0123456789",
    "aeiou",
    "bcdfghjklmnpqrstvwxyz",
    "àáâäèéêëíîïóôöúûü",
    "аеиоуыэюя",
    "бвгджзклмнпрстфхцчшщ",
    "αεηιουω",
    "άέήίόύώ",
    "βγδζθκλμνξπρστφχψ",
)
_HEX_LETTERS = "abcdef"
_NUMERIC_KINDS = ("card", "ssn", "phone", "iban")
_SAME_FORMAT_ATTEMPTS = 8
_MAX_ATTEMPTS = 64


def pseudonymise(
    docs: DataFrame, key: str, count: str | None = "n_entities"
) -> DataFrame:
    """Replace PII in the full ``text`` and write the mention count to the column named ``count``.

    Detects email, IP, MAC and street addresses; phone, card, bank and social security numbers;
    credentials; and person names. Once a person is detected in a document, each part of their name
    is also matched on its own in that document. Text between mentions is preserved exactly. Texts
    without PII, including null and empty ones, pass through unchanged and are never shuffled.

    Each input row, including duplicates, produces one output row. Other columns are preserved,
    except that an existing column named ``count`` is overwritten.
    """
    pii_pattern = _whole_word_pattern(
        f"{patterns.IDENTIFIER_PATTERN}|{patterns.PERSON_PATTERN}"
    )
    has_entities = coalesce(regexp_like("text", pii_pattern), lit(False))
    row = struct("*").alias("row")
    pii_docs = docs.filter(has_entities).select(
        monotonically_increasing_id().alias("number"), row
    )
    docs_with_names = pii_docs.withColumn(
        "names", _extract_person_names(col("row.text"))
    )
    pattern = _whole_word_pattern(
        concat_ws("|", lit(patterns.IDENTIFIER_PATTERN), "names")
    )
    matched_docs = materialize(
        docs_with_names.withColumn("found", regexp_extract_all("row.text", pattern, 0))
    )

    mentions = matched_docs.select(
        "number", posexplode("found").alias("place", "mention")
    )
    mentions = mentions.withColumn("kind", _classify_mention(col("mention")))
    mentions = materialise(
        mentions.withColumn("value", _normalise_mention(col("mention"))), "mentions"
    )
    sorted_surrogates = array_sort(
        collect_list(struct("place", _format_surrogate().alias("text")))
    )
    replacements = (
        mentions.join(build_surrogate_vault(mentions, key), ["kind", "value"])
        .groupBy("number")
        .agg(sorted_surrogates["text"].alias("replacements"))
    )

    parts = zip_with(
        split("row.text", pattern),
        "replacements",
        lambda segment, surrogate: concat_ws("", segment, surrogate),
    )
    text = coalesce(array_join(parts, ""), "row.text")
    clean_docs = docs.filter(~has_entities)
    row = col("row").withField("text", text)
    if count:
        clean_docs = clean_docs.withColumn(count, lit(0).cast("long"))
        row = row.withField(count, size("found").cast("long"))
    pseudonymised_docs = matched_docs.join(replacements, "number", "left").select(
        row.alias("row")
    )
    return clean_docs.union(pseudonymised_docs.select("row.*"))


def build_surrogate_vault(entities: DataFrame, key: str) -> DataFrame:
    """Assign a ``surrogate`` to each distinct (``kind``, ``value``) pair.

    Surrogates are unique and never equal a real value in the corpus. Colliding candidates are
    regenerated, and lengthened once the same-format attempts are exhausted. Given names are the
    exception: they are permuted within their name list, which already guarantees uniqueness.
    """
    if not key:
        raise ValueError("Surrogates need a secret key.")
    distinct_entities = materialise(
        entities.select("kind", "value").distinct(), "entities"
    )
    is_given_name = col("kind") == "given_name"
    assigned = [
        distinct_entities.filter(is_given_name).withColumn(
            "surrogate", _build_given_name_map(key)[col("value")]
        )
    ]
    pending = distinct_entities.filter(~is_given_name)
    reserved = distinct_entities.select(col("value").alias("surrogate"))
    is_first = (
        row_number().over(Window.partitionBy("surrogate").orderBy("kind", "value")) == 1
    )

    for attempt in range(_MAX_ATTEMPTS):
        reserved_lookup = reserved.withColumn("is_taken", lit(True)).distinct()
        candidates = _propose_surrogates(pending, key, attempt).join(
            reserved_lookup, "surrogate", "left"
        )
        candidates = materialise(
            candidates.withColumn("is_free", is_first & isnull("is_taken")), "proposals"
        )
        assigned.append(
            candidates.filter("is_free").select("kind", "value", "surrogate")
        )
        reserved = reserved.union(assigned[-1].select("surrogate"))
        pending = candidates.filter(~col("is_free")).select("kind", "value")
        if pending.isEmpty():
            return reduce(DataFrame.union, assigned)
    raise RuntimeError(f"{pending.count()} entities found no free surrogate.")


def _whole_word_pattern(alternatives: Column | str) -> Column:
    start = f"{patterns.WORD_START}(?:"
    end = f"){patterns.WORD_END}"
    return concat(lit(start), lit(alternatives), lit(end))


def _extract_person_names(text: Column) -> Column:
    """Extract the distinct name parts of all persons detected in the text."""
    persons = regexp_extract_all(text, _whole_word_pattern(patterns.PERSON_PATTERN), 1)
    return array_distinct(
        regexp_extract_all(array_join(persons, " "), lit(r"\p{L}+"), 0)
    )


def _classify_mention(mention: Column) -> Column:
    kind = when(mention.isin(*chain(*patterns.GIVEN_NAMES.values())), "given_name")
    for name, pattern in {
        "family_name": patterns.NAME_PATTERN,
        **patterns.PATTERNS_BY_KIND,
    }.items():
        kind = kind.when(mention.rlike(f"^(?:{pattern})$"), name)
    return kind.otherwise("secret")


def _normalise_mention(mention: Column) -> Column:
    """Return the canonical value shared by all mentions of the same entity."""
    kind = col("kind")
    return (
        when(kind.isin(*_NUMERIC_KINDS), regexp_replace(mention, r"^\+1|[^+A-Z\d]", ""))
        .when(_is_case_insensitive(mention), lower(mention))
        .otherwise(mention)
    )


def _is_case_insensitive(text: Column) -> Column:
    return (col("kind") == "email") | _is_hexadecimal(text)


def _is_hexadecimal(text: Column) -> Column:
    return col("kind").isin("ipv6", "mac", "secret") & text.rlike("^[0-9A-Fa-f:-]+$")


def _format_surrogate() -> Column:
    """Format ``surrogate`` to match the punctuation and case of ``mention``."""
    mention = col("mention")
    surrogate = col("surrogate")

    def replace_char(char: Column, index: Column) -> Column:
        # Index from the end, because the normalised value omits the North American country code.
        offset_from_end = regexp_count(substr(mention, index + 1), lit(r"[A-Z\d]"))
        position = length("value") - offset_from_end + 1
        should_replace = char.rlike(r"[A-Z\d]") & (position > 0)
        return when(should_replace, substr(surrogate, position, lit(1))).otherwise(char)

    replaced_chars = array_join(transform(split(mention, ""), replace_char), "")
    formatted_number = concat(replaced_chars, substr(surrogate, length("value") + 1))
    return (
        when(col("kind").isin(*_NUMERIC_KINDS), formatted_number)
        .when(
            _is_case_insensitive(mention) & (mention == upper(mention)),
            upper(surrogate),
        )
        .otherwise(surrogate)
    )


def _build_given_name_map(key: str) -> Column:
    """Map each given name to the next one in a keyed cyclic permutation of its name list."""
    pairs = []
    for names in patterns.GIVEN_NAMES.values():
        permuted = sorted(
            names, key=lambda name: hmac.digest(key.encode(), name.encode(), "sha256")
        )
        pairs += zip(permuted, permuted[1:] + permuted[:1])
    return _string_map_literal(pairs)


def _string_map_literal(pairs: list[tuple[str, str]]) -> Column:
    return str_to_map(lit(",".join(f"{name}:{value}" for name, value in pairs)))


def _propose_surrogates(entities: DataFrame, key: str, attempt: int) -> DataFrame:
    kind = col("kind")
    value = col("value")
    candidate = col("draft")
    inner_key, outer_key = (
        hashlib.sha256(f"{label}:{key}".encode()).hexdigest() for label in "io"
    )
    message = concat_ws(":", lit(inner_key), lit(attempt), kind, value)
    digest = sha2(concat(lit(outer_key), sha2(message, 256)), 256)

    def extract_match(pattern: str) -> Column:
        return regexp_extract(value, pattern, 0)

    # Preserve the affixes that identify the entity's type: network, country, issuer or gender.
    prefix = (
        when(kind == "card", extract_match(r"^\d"))
        .when(kind == "phone", extract_match(r"^\+\d\d"))
        .when(kind == "iban", extract_match("^.{4}"))
        .when(kind == "secret", extract_match(f"^(?:{patterns.SECRET_PREFIXES})"))
        .otherwise("")
    )
    suffix = (
        when(kind == "email", extract_match(r"\.[^.]+$"))
        .when(
            kind == "family_name",
            extract_match(f"(?<=...)(?:{'|'.join(patterns.GENDERED_SUFFIXES)})$"),
        )
        .otherwise("")
    )
    pad_count = max(0, attempt - _SAME_FORMAT_ATTEMPTS + 1)
    padding = repeat(
        when(kind.isin("family_name", "email"), "an").otherwise("0"), pad_count
    )
    body = substr(left(value, length(value) - length(suffix)), length(prefix) + 1)
    scrambled = _scramble_characters(
        concat(body, padding), col("digest"), col("is_hexadecimal")
    )
    candidates = entities.withColumns(
        {"digest": digest, "is_hexadecimal": _is_hexadecimal(value)}
    )
    surrogate = (
        when(
            kind == "ipv4",
            _scramble_ipv4(value, col("digest"), keeps_widths=not pad_count),
        )
        .when(kind == "card", _with_luhn_digit(candidate))
        .when(kind == "iban", _with_iban_check_digits(candidate))
        .when(kind == "address", _restore_address_format(candidate, value))
        .otherwise(candidate)
    )
    candidates = candidates.withColumn(
        "draft", evaluate_once(concat(prefix, scrambled, suffix))
    )
    return candidates.select("kind", "value", surrogate.alias("surrogate"))


def _scramble_characters(
    text: Column, digest: Column, is_hexadecimal: Column
) -> Column:
    """Replace each letter and digit with a pseudorandom one of the same alphabet and case."""
    alphabets = _string_map_literal(
        [(char, alphabet) for alphabet in _ALPHABETS for char in alphabet]
    )

    def scramble_char(char: Column, index: Column) -> Column:
        lower_char = lower(char)
        alphabet = coalesce(
            when(is_hexadecimal & lower_char.between("a", "f"), _HEX_LETTERS),
            alphabets[lower_char],
            when(char.rlike(r"\p{IsCyrillic}"), alphabets["б"])
            .when(char.rlike(r"\p{IsGreek}"), alphabets["β"])
            .when(char.rlike(r"\p{L}"), alphabets["b"]),
            char,
        )
        alphabet_index = pmod(xxhash64(digest, index), length(alphabet)).cast("int")
        replacement = substr(alphabet, alphabet_index + 1, lit(1))
        return when(char == lower_char, replacement).otherwise(upper(replacement))

    return array_join(transform(split(text, ""), scramble_char), "")


def _scramble_ipv4(address: Column, digest: Column, keeps_widths: bool) -> Column:
    def scramble_octet(octet: Column, index: Column) -> Column:
        width = length(octet) if keeps_widths else lit(0)
        min_value = lit([0, 0, 10, 100])[width]
        range_size = lit([256, 10, 90, 156])[width]
        return (min_value + pmod(xxhash64(digest, index), range_size)).cast("string")

    return array_join(transform(split(address, r"\."), scramble_octet), ".")


def _restore_address_format(scrambled: Column, address: Column) -> Column:
    """Restore the original street type and replace a leading zero in house numbers with 1."""
    pattern = lit(patterns.STREET_TYPE_PATTERN)
    street_type = regexp_substr(address, pattern)
    position = regexp_instr(address, pattern)
    return regexp_replace(overlay(scrambled, street_type, position), r"(?<!\S)0", "1")


def _with_luhn_digit(number: Column) -> Column:
    def weight_digit(digit: Column, index: Column) -> Column:
        doubled = translate(digit, "0123456789", "0246813579")
        return when(index % 2 == 0, doubled).otherwise(digit).cast("int")

    payload = left(number, length(number) - 1)
    digits = transform(split(reverse(payload), ""), weight_digit)
    total = F.reduce(digits, lit(0), lambda acc, digit: acc + digit)
    return concat(payload, pmod(-total, lit(10)).cast("string"))


def _with_iban_check_digits(iban: Column) -> Column:
    def accumulate_mod97(acc: Column, char: Column) -> Column:
        number = conv(char, 36, 10).cast("int")
        return (acc * when(number > 9, 100).otherwise(10) + number) % 97

    country = left(iban, lit(2))
    account = substr(iban, lit(5))
    remainder = F.reduce(
        split(concat(account, country, lit("00")), ""), lit(0), accumulate_mod97
    )
    return concat(country, lpad((98 - remainder).cast("string"), 2, "0"), account)
