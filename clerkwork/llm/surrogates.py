"""Generate keyed, collision-free surrogates that preserve each entity's kind, gender, script and format."""

import hmac
from functools import reduce
from itertools import count
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clerkwork.functions.evaluation import let
from clerkwork.llm.pii_entities import GIVEN_NAMES
from clerkwork.sources.workspace import stage_measured

# Consonants and vowels used to generate surrogates in each script; other scripts fall back to Latin.
_LETTERS_BY_SCRIPT = {
    "Cyrillic": ("бвгджзклмнпрстфхцчш", "аеиоуя"),
    "Greek": ("βγδζθκλμνξπρτφχψ", "αεηιοω"),
    "Arabic": ("بتجحدرزسشعفقكلمنه", "اوي"),
    "Hebrew": ("בגדזחטכלמנספקרשת", "אהוי"),
    "Armenian": ("բգդզլկհմնպջսվտր", "աեէիո"),
    "Georgian": ("ბგდვზთკლმნპრსტ", "აეიოუ"),
    "Devanagari": ("कगचजतदनपबमरलवसह", "नमयरलवस"),
    "Thai": ("กขคจชดตทนบปพมรลวส", "งนมยราอ"),
    "Hangul": ("김이박최정강조윤장임한오서신권황", "민서준지현우영수진호"),
    "Hiragana": ("かきくさしすたちなにはひまみやゆ", "あいえおこのもりろ"),
    "Katakana": ("カキクサシスタチナニハヒマミヤユ", "アイエオコノモリロ"),
    "Han": ("王李张刘陈杨黄赵周吴徐孙马朱胡郭何林", "明华安文平春金海山云"),
}
_LATIN_LETTERS = ("bcdfghjklmnprstvwxyz", "aeiou")
_CANDIDATES_PER_PASS = 4
_FORMAT_PRESERVING_PASSES = 4


def build_surrogate_table(entities: DataFrame, key: str) -> DataFrame:
    """Add a ``surrogate`` column to the distinct, staged ``entities`` (``kind``, ``value``).

    Surrogates are unique within a kind. Given names are permuted within the list for their script and
    gender, so that none maps to itself. For every other entity, candidates are derived from ``key``, and
    the first one that does not collide with a corpus entity, an assigned surrogate or another entity's
    higher-priority candidate is assigned. Unassigned entities are retried in the next pass. If a short
    format runs out of values, longer candidates are generated.
    """
    given_names = entities.filter("kind = 'given_name'").withColumn(
        "surrogate", _given_name_mapping(key)[F.col("value")]
    )
    assigned = [given_names]
    pending = entities.filter("kind != 'given_name'")
    reserved = pending.selectExpr("kind", "value as surrogate")
    for pass_index in count():
        attempts = range(
            pass_index * _CANDIDATES_PER_PASS, (pass_index + 1) * _CANDIDATES_PER_PASS
        )
        candidates = pending.withColumn("attempt", F.explode(F.lit(list(attempts))))
        candidates = candidates.withColumn(
            "surrogate",
            _generate_candidate(
                key, max(pass_index - _FORMAT_PRESERVING_PASSES + 1, 0)
            ),
        )
        # Reserved values have a null attempt, which sorts first, so they take priority over any candidate.
        by_surrogate = candidates.unionByName(
            reserved, allowMissingColumns=True
        ).groupBy("kind", "surrogate")
        deduplicated = by_surrogate.agg(
            F.min(F.struct("attempt", "value")).alias("first")
        ).select("kind", "surrogate", "first.*")
        eligible = deduplicated.filter(F.isnotnull("attempt")).unionByName(
            pending, allowMissingColumns=True
        )
        pass_result, metrics = stage_measured(
            eligible.groupBy("kind", "value").agg(
                F.min_by("surrogate", "attempt").alias("surrogate")
            ),
            waiting=F.count_if(F.isnull("surrogate")),
        )
        assigned.append(pass_result.filter(F.isnotnull("surrogate")))
        if not metrics["waiting"]:
            return reduce(DataFrame.unionByName, assigned)
        pending = pass_result.filter(F.isnull("surrogate")).drop("surrogate")
        reserved = reserved.unionByName(assigned[-1].drop("value"))


def _given_name_mapping(key: str) -> Column:
    """Build a cyclic map from each given name to the next in its list, ordered by HMAC under ``key``."""
    pairs = []
    for names in GIVEN_NAMES.values():
        shuffled = sorted(
            map(str.lower, names),
            key=lambda name: hmac.digest(key.encode(), name.encode(), "sha256"),
        )
        pairs += [
            f"{name}:{successor}"
            for name, successor in zip(shuffled, shuffled[1:] + shuffled[:1])
        ]
    return F.str_to_map(F.lit(",".join(pairs)))


def _generate_candidate(key: str, extra_length: int) -> Column:
    kind, value = F.col("kind"), F.col("value")

    def generate_from_seed(seed: Column) -> Column:
        ip_address = _generate_ip_address(
            seed,
            F.lit(".".join(["100"] * (3 + extra_length))) if extra_length else value,
        )
        scrambled = _scramble(
            seed, kind, F.concat(value, F.repeat(F.left(value, F.lit(1)), extra_length))
        )
        card = let(
            F.concat(F.left(value, F.lit(1)), F.substr(scrambled, F.lit(3))),
            _with_check_digit,
        )
        iban = let(
            F.substr(scrambled, F.lit(5)),
            lambda account: _build_iban(F.left(value, F.lit(2)), account),
        )
        checksum_cases = F.when(kind == "card", card).when(kind == "iban", iban)
        return checksum_cases.when(kind == "ipv4", ip_address).otherwise(scrambled)

    return let(
        F.sha2(F.concat_ws("\n", F.lit(key), kind, "attempt", value, F.lit(key)), 256),
        generate_from_seed,
    )


def _scramble(seed: Column, kind: Column, template: Column) -> Column:
    """Replace each digit with a pseudorandom digit and each letter with one from the same script.

    Secrets and other codes keep their case, and hexadecimal codes remain hexadecimal.
    """
    is_code = kind.isin("secret", "ipv6", "mac", "iban")

    def replace_character(
        is_hex: Column, character: Column, position: Column
    ) -> Column:
        def alternate_letters(letters: tuple[str, str]) -> Column:
            return F.when(position % 2 == 0, letters[0]).otherwise(letters[1])

        code_letters = F.when(character.between("a", "z"), ascii_lowercase).otherwise(
            ascii_uppercase
        )
        alphabet = (
            F.when(character.rlike(r"\p{N}"), digits)
            .when(~character.rlike(r"\p{L}") & (position > 0), character)
            .when(is_code, F.left(code_letters, F.when(is_hex, 6).otherwise(26)))
        )
        for script, letters in _LETTERS_BY_SCRIPT.items():
            alphabet = alphabet.when(
                character.rlike(rf"\p{{Is{script}}}"), alternate_letters(letters)
            )
        return let(
            alphabet.otherwise(alternate_letters(_LATIN_LETTERS)),
            lambda letters: F.substring(
                letters, _seeded_random_index(seed, position, F.length(letters)) + 1, 1
            ),
        )

    def replace_all(is_hex: Column) -> Column:
        characters = F.regexp_extract_all(template, F.lit("(?s)."), 0)
        return F.array_join(
            F.transform(
                characters,
                lambda character, position: replace_character(
                    is_hex, character, position
                ),
            ),
            "",
        )

    return let(~template.rlike("[g-zG-Z]"), replace_all)


def _generate_ip_address(seed: Column, template: Column) -> Column:
    """Generate an IP address whose octets have the same number of digits as the template's."""

    def generate_octet(original: Column, position: Column) -> Column:
        min_value, num_choices = (
            F.element_at(F.lit(by_length), F.length(original))
            for by_length in ([1, 10, 100], [9, 90, 155])
        )
        return (min_value + _seeded_random_index(seed, position, num_choices)).cast(
            "string"
        )

    return F.array_join(F.transform(F.split(template, r"\."), generate_octet), ".")


def _with_check_digit(number: Column) -> Column:
    """Append the Luhn check digit that makes ``number`` a valid card number."""

    def apply_luhn_weight(digit: Column, position: Column) -> Column:
        return (
            F.when(position % 2 == 0, F.translate(digit, digits, "0246813579"))
            .otherwise(digit)
            .cast("int")
        )

    total = F.aggregate(
        F.transform(F.split(F.reverse(number), ""), apply_luhn_weight),
        F.lit(0),
        lambda acc, x: acc + x,
    )
    return F.concat(number, F.pmod(-total, F.lit(10)).cast("string"))


def _build_iban(country: Column, account: Column) -> Column:
    """Build a valid IBAN from a country code and account number by computing its two check digits."""

    def accumulate_mod97(acc: Column, character: Column) -> Column:
        return F.concat(acc.cast("string"), F.conv(character, 36, 10)).cast("int") % 97

    check_digits = 98 - F.aggregate(
        F.split(F.concat(account, country, F.lit("00")), ""), F.lit(0), accumulate_mod97
    )
    return F.concat(country, F.lpad(check_digits.cast("string"), 2, "0"), account)


def _seeded_random_index(seed: Column, position: Column, num_choices: Column) -> Column:
    return F.pmod(F.xxhash64(seed, position), num_choices).cast("int")
