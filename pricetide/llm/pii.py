"""Format-preserving pseudonyms for personal data in texts, as column expressions.

Card numbers, phone numbers, social security numbers, network addresses and
dates that pass their checks are replaced by another valid value of the same
format. The replacement is a keyed permutation of all values of that format (a
Feistel network over digits, octets or days), so equal values get equal
pseudonyms in every document and different values stay different. Mail
addresses, which have no fixed format, get a keyed digest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 8
#: One in nine numbers is no valid social security number, so that many in a row are never met.
LONGEST_WALK = 40

CARD = r"(?<![0-9])(?:[0-9]{13,19}|[0-9]{4}(?<gap>[ -])[0-9]{4}\k<gap>[0-9]{4}\k<gap>[0-9]{4})(?![0-9])"
#: Behind a space, these begin something else than the next group of a phone number.
_ADDRESS_NEXT = r" [0-9]{1,3}(?:\.[0-9]{1,3}){3}(?![0-9])"
_DATE_NEXT = r" (?:(?:19|20)[0-9]{2}|[0-9]{2}[./][0-9]{2}[./][0-9]{4})(?![0-9])"
_GROUP = rf"(?!{_ADDRESS_NEXT})[ .-]?[0-9]{{2,4}}"
#: Complete numbers come first and end there; only other groupings go on for as long as groups follow.
PHONE = r"(?:(?:\+[0-9]{1,3}[ .-]?)?\([0-9]{2,4}\)|\+[0-9]{1,3}[ .-]?[0-9]{2,4})[ .-]?[0-9]{3,4}[ .-]?[0-9]{4}(?![0-9])" \
        r"|(?:(?:\+[0-9]{1,3}[ .-]?)?\([0-9]{2,4}\)|\+[0-9]{1,3}[ .-]?[0-9]{3})[ .-]?[0-9]{3,4}[ .-]?[0-9]{3}" \
        rf"(?={_DATE_NEXT})" \
        rf"|(?:\+[0-9]{{1,3}}[ .-]?)?\([0-9]{{2,4}}\)[ .-]?[0-9]{{2,4}}(?:{_GROUP}){{1,2}}(?![0-9])" \
        rf"|\+[0-9]{{1,3}}(?:{_GROUP}){{2,4}}(?![0-9])|(?<![0-9.-])[0-9]{{3}}-[0-9]{{3}}-[0-9]{{4}}(?![0-9-])"
SOCIAL = r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])"
ADDRESS = r"(?<![0-9.])[0-9]{1,3}(?:\.[0-9]{1,3}){3}(?![0-9]|\.[0-9])"
DATE = r"(?<![0-9-])[0-9]{4}-[0-9]{2}-[0-9]{2}(?![0-9-])|(?<![0-9./])[0-9]{2}(?<cut>[./])[0-9]{2}\k<cut>[0-9]{4}(?![0-9])"
MAIL = r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
#: The number that begins an international phone number: one or two digits for these, three for all others.
COUNTRY = r"^\+(?:1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|[0-9]{3})"
VALID_SOCIAL = "^(?!000|666|9)...-?(?!00)..-?(?!0000)"
ANY = f"{MAIL}|{ADDRESS}|{DATE}|{SOCIAL}|{CARD}|{PHONE}"
#: Occurs in every match of ANY, and is quick to look for.
HINT = "@|[0-9][-0-9 ().+/]{6}"

#: First days of the spans within which dates are permuted, and two factors of each one's number of days. They hold
#: all dates of four-digit years; those that may be someone's date of birth stay among themselves.
SPANS = (("2079-06-07", 1864, 1552), ("1900-01-01", 256, 256), ("0001-01-01", 745, 931))


def feistel(left: Column, right: Column, most_left: Column, most_right: Column, tweak: Column, key: str) -> Column:
    """struct(left, right): a keyed permutation of all pairs below (most_left, most_right)."""
    def mixed(i: Column, half: Column, most: Column) -> Column:
        digest = F.sha2(F.concat_ws("|", F.lit(key), tweak, i, half), 256)
        return F.conv(F.substring(digest, 1, 15), 16, 10).cast("long") % most

    def turn(s: Column, i: Column) -> Column:
        return F.when(i % 2 == 1, F.struct(
            ((s["left"] + mixed(i, s["right"], most_left)) % most_left).alias("left"), s["right"].alias("right"))
        ).otherwise(F.struct(
            s["left"].alias("left"), ((s["right"] + mixed(i, s["left"], most_right)) % most_right).alias("right")))

    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)),
                       F.struct(left.cast("long").alias("left"), right.cast("long").alias("right")), turn)


def permuted_digits(digits: Column, kind: str, key: str) -> Column:
    """Another string of as many digits; two digits at least."""
    n = F.length(digits)
    half = F.floor(n / 2).cast("int")
    power = [F.pow(F.lit(10), k).cast("long") for k in (half, n - half)]
    s = feistel(F.substr(digits, F.lit(1), half), F.substr(digits, half + 1), *power,
                F.concat(F.lit(kind), n.cast("string")), key)
    return F.transform(F.array(s), lambda s: F.concat(F.lpad(s["left"].cast("string"), half, F.lit("0")),
                                                      F.lpad(s["right"].cast("string"), n - half, F.lit("0"))))[0]


def _luhn_sum(digits: Column, first: int) -> Column:
    """The Luhn sum; the digit `first` places from the right is the first that counts double."""
    turned = F.reverse(digits)

    def add(total: Column, i: Column) -> Column:
        d = F.substr(turned, i, F.lit(1)).cast("int")
        return total + F.when((i - first) % 2 == 0, 2 * d - F.when(d > 4, 9).otherwise(0)).otherwise(d)

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add)


def _refilled(form: Column, digits: Column) -> Column:
    """`form` with its digits replaced, from left to right, by `digits`."""
    def put(s: Column, c: Column) -> Column:
        is_digit = c.between("0", "9")
        return F.struct(F.concat(s["out"], F.when(is_digit, F.substr(digits, s["at"], F.lit(1))).otherwise(c))
                        .alias("out"), (s["at"] + is_digit.cast("int")).alias("at"))

    return F.aggregate(F.split(form, ""), F.struct(F.lit("").alias("out"), F.lit(1).alias("at")), put,
                       lambda s: s["out"])


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of one match of `ANY`; a value that fails its check stays as it is."""
    digits = F.regexp_replace(value, "[^0-9]", "")
    octets = F.transform(F.split(value, r"\."), lambda o: o.try_cast("long"))
    address = F.transform(F.array(feistel(octets[0] * 256 + octets[1], octets[2] * 256 + octets[3],
                                          F.lit(65536), F.lit(65536), F.lit("address"), key)),
                          lambda s: F.concat_ws(".", F.floor(s["left"] / 256), s["left"] % 256,
                                                F.floor(s["right"] / 256), s["right"] % 256))[0]
    forms = ["yyyy-MM-dd", "dd.MM.yyyy", "dd/MM/yyyy", "MM/dd/yyyy"]
    form = F.coalesce(*(F.when(F.to_date(F.try_to_timestamp(value, F.lit(f))).isNotNull(), F.lit(f)) for f in forms))
    given = F.to_date(F.try_to_timestamp(value, form))
    first, most_left, most_right = (F.coalesce(*(
        F.when(given >= F.lit(span[0]).cast("date"), F.lit(span[k])) for span in SPANS)) for k in range(3))
    first = first.cast("date")
    day = F.datediff(given, first)
    date = F.transform(F.array(feistel(F.floor(day / most_right), day % most_right, most_left, most_right,
                                       F.lit("date"), key)),
                       lambda s: F.date_add(first, (s["left"] * most_right + s["right"]).cast("int")))[0]
    written = F.coalesce(*(F.when(form == f, F.date_format(date, f)) for f in forms))
    payload = permuted_digits(F.substr(digits, F.lit(1), F.length(digits) - 1), "card", key)
    card = F.transform(F.array(payload), lambda p: F.concat(
        p, ((10 - _luhn_sum(p, 1) % 10) % 10).cast("string")))[0]
    # Walking on along the permutation ends at a valid number, as the first one was valid.
    social = F.aggregate(F.sequence(F.lit(1), F.lit(LONGEST_WALK)), digits, lambda s, i: F.when(
        (i == 1) | ~s.rlike(VALID_SOCIAL), permuted_digits(s, "social", key)).otherwise(s))
    country = F.regexp_extract(value, COUNTRY, 0)
    local = F.substr(value, F.length(country) + 1)
    phone = F.concat(country, _refilled(local, permuted_digits(F.regexp_replace(local, "[^0-9]", ""), "phone", key)))
    mail = F.concat(F.lit("p"), F.substring(F.sha2(F.concat_ws("|", F.lit(key), F.lit("mail"), F.lower(value)), 256),
                                            1, 16), F.lit("@example.invalid"))

    def is_a(pattern: str) -> Column:
        return value.rlike(f"^(?:{pattern})$")

    return (F.when(value.contains("@"), mail)
            .when(is_a(ADDRESS), F.when(F.forall(octets, lambda o: o <= 255), address).otherwise(value))
            .when(is_a(DATE), F.coalesce(written, value))
            .when(is_a(SOCIAL), F.when(value.rlike(VALID_SOCIAL), _refilled(value, social)).otherwise(value))
            .when(is_a(CARD), F.when(_luhn_sum(digits, 2) % 10 == 0, _refilled(value, card)).otherwise(value))
            .when(F.length(digits).between(7, 15), phone).otherwise(value))


def pseudonymized(text: Column, key: str) -> Column:
    """The text with every valid value replaced; null stays null, other texts stay as they are."""
    values = F.transform(F.regexp_extract_all(text, F.lit(ANY), F.lit(0)), lambda v: pseudonym(v, key))
    rebuilt = F.array_join(F.zip_with(F.split(text, ANY), values,
                                      lambda a, b: F.concat(a, F.coalesce(b, F.lit("")))), "")
    return F.when(text.rlike(HINT) & text.rlike(ANY), rebuilt).otherwise(text)


def pseudonymize(documents: DataFrame, key: str) -> DataFrame:
    """All columns of `documents`, with personal data in `text` replaced. Whoever has `key` can find a value's
    pseudonym again, so keep it as secret as the texts; it also stands in query plans and event logs. An empty key is an
    error."""
    if not key:
        raise ValueError("pseudonyms need a key")
    return documents.withColumn("text", pseudonymized(F.col("text"), key))
