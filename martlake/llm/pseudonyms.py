"""Replace personal data by keyed pseudonyms of the same format, with built-in Spark expressions only.

A validated number or date is one of a known number of possible values. A Feistel
network permutes these values under a secret key: the value is split into two
parts, and each part in turn is shifted by a keyed hash of the other. The result is
again a valid value of the format. Equal values get equal pseudonyms in every
document and different values different ones, so records stay linked.

========  ==========================================  =====================================
kind      accepted if                                 permuted
========  ==========================================  =====================================
card      13 to 19 digits with a right check digit    digits after the first; new check digit
phone     North American number in a usual notation   all parts; valid codes give valid codes
ip        four numbers up to 255                      all 32 bits
ssn       valid area, group and serial number         all three, within the valid ones
date      an existing day of the years 1600 to 2399   the day within its 400 years
email     an address                                  replaced by a keyed address
========  ==========================================  =====================================
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlake.llm.common import table

#: Setting that holds the secret key; without it a fixed key is used, which protects nothing against its readers.
KEY_SETTING = "spark.martlake.pseudonymKey"
ROUNDS = 8

#: What may be personal data. Each part starts at a place where no longer value goes on, and repeats a bounded number of times.
#: A value goes on at a digit, or at a sign of its own format with a digit behind it; a comma always ends it.
CANDIDATE = (
    r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{1,64}+@[A-Za-z0-9-]{1,63}(?:\.[A-Za-z0-9-]{1,63}){1,8}"
    r"|(?<![0-9])(?:"
    r"(?<![0-9]-)(?:"
    r"[0-9]{4}-[0-9]{2}-[0-9]{2}"
    r"|[0-9]{3}-[0-9]{2}-[0-9]{4}"
    r"|[0-9]{4}[ -][0-9]{4}[ -][0-9]{4}[ -][0-9]{4}"
    r"|[0-9]{4}[ -][0-9]{6}[ -][0-9]{4,5}"
    r")(?!-[0-9])"
    r"|[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}"
    r"|(?<![0-9]\.)(?:[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}|[0-9]{13,19})(?!\.[0-9])"
    r"|(?<![0-9][.-])(?:\+?1[ .-]?)?(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![.-][0-9])"
    r")(?![0-9])"
)


def feistel(value: str, left: str, right: str, key: str, kind: str) -> str:
    """SQL that permutes ``value``, from 0 to left * right - 1, where these are the sizes of its two parts.

    ``key`` is the secret key, as SQL.
    """

    def shift(part: str) -> str:
        return f"cast(conv(substr(sha2(concat({key}, ':{kind}:', r, ':', {part}), 256), 1, 15), 16, 10) as bigint)"

    rounds = (
        f"aggregate(sequence(1, {ROUNDS}), named_struct('a', {value} div {right}, 'b', {value} % {right}), (s, r) -> "
        f"if(r % 2 = 1, named_struct('a', (s.a + {shift('s.b')} % {left}) % {left}, 'b', s.b), "
        f"named_struct('a', s.a, 'b', (s.b + {shift('s.a')} % {right}) % {right})), s -> s.a * {right} + s.b)"
    )
    return rounds


def _luhn_sum(digits: str, odd: int) -> str:
    """SQL for the check sum of a string of digits; those at even distance from the end count double if ``odd`` is 0."""
    return (
        f"aggregate(transform(split(reverse({digits}), ''), (c, i) -> cast(c as int) * if(i % 2 = {odd}, 1, 2)), 0L, "
        "(t, v) -> t + v div 10 + v % 10)"
    )


def _refill(text: str, digits: str) -> str:
    """SQL that writes new digits into the places of the digits of ``text``, keeping the signs between them."""
    return _let(
        "w",
        digits,
        f"aggregate(split({text}, ''), named_struct('t', '', 'n', 0), (s, c) -> if(c rlike '[0-9]', "
        "named_struct('t', concat(s.t, substr(w, s.n + 1, 1)), 'n', s.n + 1), "
        "named_struct('t', concat(s.t, c), 'n', s.n)), s -> s.t)",
    )


def _let(name: str, value: str, body: str) -> str:
    """SQL that computes ``value`` once and uses it as ``name`` in ``body``."""
    return f"element_at(transform(array({value}), {name} -> {body}), 1)"


def pseudonym(value: str, key: str) -> str:
    """SQL for the pseudonym of one candidate; candidates that are no valid value come back unchanged."""
    digits = f"regexp_replace({value}, '[^0-9]', '')"
    # A card keeps its first digit, which names the industry; 10^8 times a power of ten covers the digits up to the last.
    wide = "cast(rpad('1', length(d) - 9, '0') as bigint)"
    middle = f"lpad(cast({feistel('cast(substr(d, 2, length(d) - 2) as bigint)', '100000000L', wide, key, 'card')} as string), length(d) - 2, '0')"
    card = _let(
        "d",
        digits,
        f"if({_luhn_sum('d', 0)} % 10 <> 0, {value}, "
        + _let(
            "m",
            f"concat(substr(d, 1, 1), {middle})",
            _refill(value, f"concat(m, cast((10 - {_luhn_sum('m', 1)} % 10) % 10 as string))"),
        )
        + ")",
    )
    # Area and exchange codes run from 200 to 999, without those that end in 11. Numbers with another code are
    # personal data as well; they keep it, so that they don't collide with the pseudonyms of valid ones.
    area, exchange, line = (f"cast(substr(p, {at}, {size}) as bigint)" for at, size in ((1, 3), (4, 3), (7, 4)))
    valid_area, valid_exchange = (f"substr(p, {at}, 3) rlike '^[2-9](?!11)'" for at in (1, 4))

    def rank(code: str) -> str:
        return f"({code} div 100 * 99 - 198 + {code} % 100 - if({code} % 100 > 11, 1, 0))"

    def code(rank: str) -> str:
        return f"cast(200 + {rank} div 99 * 100 + {rank} % 99 + if({rank} % 99 >= 11, 1, 0) as string)"

    whole = feistel(f"(({rank(area)} * 792 + {rank(exchange)}) * 10000 + {line})", "79200L", "79200L", key, "phone")
    without_exchange = feistel(f"({rank(area)} * 10000 + {line})", "2400L", "3300L", key, "area")
    without_area = feistel("cast(substr(p, 4, 7) as bigint)", "3200L", "3125L", key, "line")
    last = "lpad(cast(n % 10000 as string), 4, '0')"
    number = _let(
        "p",
        "right(d, 10)",
        f"case when {valid_area} and {valid_exchange} then "
        + _let("n", whole, f"concat({code('(n div 7920000)')}, {code('(n div 10000 % 792)')}, {last})")
        + f" when {valid_area} then "
        + _let("n", without_exchange, f"concat({code('(n div 10000)')}, substr(p, 4, 3), {last})")
        + f" else concat(left(p, 3), lpad(cast({without_area} as string), 7, '0')) end",
    )
    phone = _let("d", digits, _refill(value, f"concat(left(d, length(d) - 10), {number})"))
    packed = "aggregate(o, 0L, (t, x) -> t * 256 + cast(x as bigint))"
    ip = _let(
        "o",
        f"split({value}, '[.]')",
        f"if(exists(o, x -> cast(x as int) > 255), {value}, "
        + _let(
            "n",
            feistel(packed, "65536L", "65536L", key, "ip"),
            "concat_ws('.', n div 16777216, n div 65536 % 256, n div 256 % 256, n % 256)",
        )
        + ")",
    )
    # Social security areas 001 to 899 without 666, groups 01 to 99, serials 0001 to 9999.
    area = "cast(substr(d, 1, 3) as bigint)"
    ssn = _let(
        "d",
        digits,
        f"if(d rlike '^(000|666|9)|^...00|0000$', {value}, "
        + _let(
            "n",
            feistel(
                f"((({area} - if({area} > 666, 2, 1)) * 99 + cast(substr(d, 4, 2) as bigint) - 1) * 9999 + cast(substr(d, 6, 4) as bigint) - 1)",
                "88902L",
                "9999L",
                key,
                "ssn",
            ),
            "concat(lpad(cast(n div 989901 + if(n div 989901 >= 665, 2, 1) as string), 3, '0'), '-', "
            "lpad(cast(n div 9999 % 99 + 1 as string), 2, '0'), '-', lpad(cast(n % 9999 + 1 as string), 4, '0'))",
        )
        + ")",
    )

    def date(pattern: str, otherwise: str) -> str:
        """400 years of the calendar have 146,097 days: 189 times 773."""
        start = "if(t < date'2000-01-01', date'1600-01-01', date'2000-01-01')"
        day = feistel(f"cast(datediff(t, {start}) as bigint)", "189L", "773L", key, "date")
        return _let(
            "t",
            f"cast(try_to_timestamp({value}, {pattern}) as date)",
            f"if(t is null or t < date'1600-01-01' or t >= date'2400-01-01', {otherwise}, "
            f"date_format(date_add({start}, cast({day} as int)), {pattern}))",
        )

    padded = f"{value} rlike '^../../'"
    slashed = date(
        f"if({padded}, 'MM/dd/yyyy', 'M/d/yyyy')", date(f"if({padded}, 'dd/MM/yyyy', 'd/M/yyyy')", value)
    )
    email = f"concat('user-', substr(sha2(concat({key}, ':email:', lower({value})), 256), 1, 16), '@example.invalid')"
    return (
        f"case when {value} like '%@%' then {email} "
        f"when {value} rlike '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$' then {date("'yyyy-MM-dd'", value)} "
        f"when {value} rlike '^[0-9]{{3}}-[0-9]{{2}}-[0-9]{{4}}$' then {ssn} "
        f"when {value} like '%/%' then {slashed} "
        f"when {value} rlike '^[0-9]+[.][0-9]+[.][0-9]+[.][0-9]+$' and not {value} rlike '[0-9]{{4}}' then {ip} "
        f"when length({digits}) >= 13 then {card} else {phone} end"
    )


def pseudonymise(docs: DataFrame, key: str | None = None) -> DataFrame:
    """The documents with personal data in ``text`` replaced, in their own columns; ``n_chars`` follows, if there is one.

    ``key`` is the secret key, by default the session's ``spark.martlake.pseudonymKey``.
    Texts without a digit or an ``@``, null and empty ones included, are unchanged. Texts of any
    length are searched whole; repeated rows get the same pseudonyms.
    """
    secret = key or docs.sparkSession.conf.get(KEY_SETTING, "martlake")
    secret = f"'{hashlib.sha256(secret.encode()).hexdigest()}'"
    replaced = F.expr(
        f"if(text rlike '[0-9@]', array_join(zip_with(split(text, r'{CANDIDATE}', -1), "
        f"regexp_extract_all(text, r'{CANDIDATE}', 0), (gap, v) -> "
        f"concat(gap, if(v is null, '', {pseudonym('v', secret)}))), ''), text)"
    )
    changed = docs.withColumn("text", replaced)
    if "n_chars" in docs.columns:
        changed = changed.withColumn("n_chars", F.coalesce(F.length("text").cast(docs.schema["n_chars"].dataType), "n_chars"))
    return changed


def corpus_pseudonyms(spark: SparkSession, folder: str) -> DataFrame:
    """All documents with pseudonyms in place of personal data."""
    return pseudonymise(table(spark, folder, "documents"))
