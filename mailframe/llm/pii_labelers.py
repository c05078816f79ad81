"""PII candidate detectors and the weak labelers that vote on their matches. All patterns are Java regular expressions.

Patterns that scan whole texts run in linear time without growing the stack: their quantifiers are possessive, and
they cannot restart in the middle of a run of characters that has already been tried.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    concat,
    conv,
    forall,
    length,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    replace,
    reverse,
    right,
    split,
    substring_index,
    transform,
    translate,
    when,
)

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "ssn", "iban", "address", "name", "secret")


class Detector(NamedTuple):
    """A candidate regex, run on texts matching the `needs` prefilter. Valid `base` matches are known positives."""

    kind: str
    needs: str | None
    pattern: str
    base: bool = False


class Signal(NamedTuple):
    """A rule that emits `vote` when the pattern for a candidate's kind matches its `value`, `before` or `after` text.

    A `timid` signal relies on weak evidence, so it abstains if any labeler casts a negative vote.
    """

    name: str
    vote: int
    part: str
    patterns: dict[tuple[str, ...], str]
    timid: bool = False


def _build_alternation(words: str) -> str:
    return f"(?:{'|'.join(words.split())})"


def _build_cue_pattern(words: str) -> str:
    """Build a regex that matches one of the cue words followed by at most three more words before the candidate."""
    return rf"(?iu)(?<!\p{{L}}){_build_alternation(words)}(?:[^\p{{L}}\n]++\p{{L}}++){{0,3}}[^\p{{L}}\n]++\z"


# Gazetteers: common English, French, German and Spanish names, and words that indicate places and organisations.
_GIVEN_NAMES = _build_alternation(
    """Alice Amanda Andreas Andrew Anna Antonio Barbara Carlos Carmen Catherine Charles Christopher Claire Daniel
    David Elizabeth Emily Emma Francisco François George Hans Isabel James Jane Javier Jean Jennifer Jessica John
    José Joseph Juan Julia Jürgen Karen Klaus Laura Linda Lucía Manuel Margaret Maria María Marie Mary Matthew
    Michael Michel Monika Nathalie Nicolas Olivia Patricia Paul Peter Philippe Pierre Richard Robert Sabine Sarah
    Sophie Stefan Susan Thomas Ursula William Wolfgang"""
)
_SURNAMES = _build_alternation(
    """Anderson Becker Bernard Brown Clark Davis Doe Dubois Durand Fernández Fischer Garcia García González Harris
    Hoffmann Jackson Johnson Jones Laurent Lee Lewis Lopez López Martin Martinez Martínez Meyer Miller Moore Moreau
    Müller Nguyen Patel Pérez Robinson Rodriguez Rodríguez Sánchez Schmidt Schneider Smith Taylor Thompson Wagner
    Walker Wang Weber Williams Wilson"""
)
_STREET_TYPES = _build_alternation(
    "Avenue Ave Boulevard Blvd Court Drive Lane Place Road Rd Square Street St Terrace Way"
)
_GERMAN_STREETS = _build_alternation(
    "allee damm gasse platz str strasse straße ufer weg"
)
_FRENCH_STREETS = _build_alternation(
    "allée avenue bd boulevard chemin cours impasse place quai route rue"
)
_SPANISH_STREETS = _build_alternation(
    "av avda avenida calle camino carrera carretera paseo plaza ronda vía"
)
_KEY_PREFIXES = _build_alternation(
    "AIza AKIA ASIA eyJ gh[opsu]_ github_pat_ glpat- hf_ npm_ [rs]k[_-] xox[abprs]- -----BEGIN"
)
_SECRET_WORDS = _build_alternation(
    "api.?key contraseña kennwort passe passphrase passwd password passwort pwd secret token"
)
_EMAIL_TLDS = _build_alternation("com de edu es fr gov info io net org uk")
_IBAN_COUNTRY_CODES = _build_alternation(
    "AT BE CH DE DK ES FI FR GB IE IT LU NL NO PL PT SE"
)
_INSTITUTION_WORDS = _build_alternation(
    """Airlines Airport Avenue Bank Bridge Center Church City Club College Commons Company Corp Council County
    Foundation Group Hospital Hotel Inc Institute Island Kingdom Library License Ltd Motors Museum News Ocean Office
    Park Press Public Republic River Road School Services Square States Street Systems Times Tower University Valley"""
)
_PLACE_PREFIXES = _build_alternation(
    "Cape Central East Fort Great Lake Las Los Mount New North Port Saint San Santa South United West"
)
_CALENDAR_WORDS = _build_alternation(
    r"\p{L}+day January February March July September October November December"
)
_COMMON_SUFFIXES = _build_alternation(
    "ence ical ics ional ism ity ment ness ning ogy sion tion ture ware"
)
_DETERMINERS = "a an das dem den der des die ein eine el its la las le les los our the their this un una une your"
_PLACE_PREPOSITIONS = "across at en im in inside into nach near outside throughout visit visited visiting à"
_ROLES = """applicant attn author by cc client contact customer employee from guest owner patient sender tenant to
    witness"""
_VERBS = _build_alternation(
    r"""\p{Ll}{3,}ed a\x20dit came dijo gave had has is led left lives made met ran said sagte says sent spoke told took
    was went who will won works writes wrote"""
)
_TITLES = (
    "Dear Dr Frau Hello Herr Hi Madame Mme Monsieur Mr Mrs Ms Prof Señor Señora Sr Sra"
)
_SENTENCE_OPENERS = """After And As Ask At Before But By Call Contact Das Der Die El For From If In La Le Les Los Meet
    Of On Patient Tell Thanks The Then This To Today When While With Yesterday"""

_DIGIT = "[0-9]"
_EMAIL_LOCAL_CHAR = "[A-Za-z0-9._%+-]"
_NUMBER_START_BOUNDARY = r"(?<![\p{L}0-9])(?<![0-9][.,-])"
_NUMBER_END_BOUNDARY = r"(?![\p{L}0-9]|[.,-][0-9])"
_AT, _DOT = (
    rf"(?:\x20?[(\[]{word}[)\]]\x20?|\x20{word}\x20)" for word in ("at", "dot")
)
_CAPITALISED_WORD = r"(?:\p{Lu}['’]|Ma?c)?\p{Lu}\p{Ll}++"
_NAME_PARTICLE = r"(?:(?:van\x20de[nr]|van|da|dos|bin)\x20|[ae]l-)"
_ROMANCE_NAME = rf"(?:[\x20-](?:{_build_alternation('de del des du la las le los')}[\x20-]|[dl]['’]){{0,2}}{_CAPITALISED_WORD}){{1,4}}"
_HOUSE_NUMBER = rf"[0-9]{{1,4}}[a-z]?{_NUMBER_END_BOUNDARY}"
_POSTCODE_AND_TOWN = rf"(?:,?\x20[0-9]{{5}}\x20{_CAPITALISED_WORD})?"
_KEY_CHAR = r"[\w+/-]"
_PEM_KEY_LABEL = r"[A-Z\x20]{1,20}PRIVATE\x20KEY-----"

DETECTORS = (
    Detector(
        "email",
        "@",
        rf"(?:\G|(?<!{_EMAIL_LOCAL_CHAR})){_EMAIL_LOCAL_CHAR}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        base=True,
    ),
    Detector(
        "ip", _DIGIT, r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++", base=True
    ),
    Detector("card", _DIGIT, r"[0-9](?:[\x20-]?[0-9])++", base=True),
    Detector("phone", _DIGIT, r"\+[0-9][\x20().0-9-]+[0-9]", base=True),
    # Email addresses obfuscated with "at" and "dot" to evade crawlers.
    Detector(
        "email",
        r"t[)\]]|\x20dot\x20",
        rf"(?<![\w.+-])[\w.+-]++{_AT}[A-Za-z0-9-]++(?:(?:\.|{_DOT})[A-Za-z0-9-]++)++",
    ),
    Detector(
        "ip", _DIGIT, r"(?<![\w:])\p{XDigit}{1,4}(?:::?\p{XDigit}{1,4}){2,7}(?![\w:])"
    ),
    # The next two also match numbers adjacent to other digits, which the base patterns merge into one match.
    Detector(
        "card",
        _DIGIT,
        rf"{_NUMBER_START_BOUNDARY}(?:[0-9]{{13,19}}|[0-9]{{4}}(?:[\x20.-][0-9]{{4}}){{3}}){_NUMBER_END_BOUNDARY}",
    ),
    Detector(
        "phone",
        _DIGIT,
        rf"{_NUMBER_START_BOUNDARY}(?:\+[0-9]{{1,3}}[\x20.-]?)?(?:0[0-9](?:[\x20.-][0-9]{{2}}){{4}}"
        rf"|(?:\([0-9]{{2,4}}\)|[0-9]{{2,4}})[\x20.-]?[0-9]{{3,4}}[\x20.-]?[0-9]{{4}}){_NUMBER_END_BOUNDARY}",
    ),
    Detector(
        "ssn",
        _DIGIT,
        rf"{_NUMBER_START_BOUNDARY}[0-9]{{3}}([\x20-])[0-9]{{2}}\1[0-9]{{4}}{_NUMBER_END_BOUNDARY}",
    ),
    Detector(
        "iban",
        _DIGIT,
        r"(?<!\w)[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?(?!\w)",
    ),
    Detector(
        "address",
        _DIGIT,
        rf"{_NUMBER_START_BOUNDARY}[0-9]{{1,5}}[A-Z]?(?:\x20(?:{_CAPITALISED_WORD}|[0-9]{{1,3}}[a-z]{{2}})){{2,3}}",
    ),
    Detector(
        "address",
        _DIGIT,
        rf"(?=\p{{Lu}})(?<![\p{{L}}-])(?:{_CAPITALISED_WORD}(?<=er)\x20(?=(?iu:{_GERMAN_STREETS}))|(?:{_CAPITALISED_WORD}-){{1,3}})?"
        rf"{_CAPITALISED_WORD}(?=\.?\x20[0-9])(?<=(?iu:{_GERMAN_STREETS}))\.?\x20{_HOUSE_NUMBER}{_POSTCODE_AND_TOWN}",
    ),
    Detector(
        "address",
        _DIGIT,
        rf"{_NUMBER_START_BOUNDARY}[0-9]{{1,4}}(?:\x20?(?:bis|ter))?,?\x20(?iu:{_FRENCH_STREETS}){_ROMANCE_NAME}{_POSTCODE_AND_TOWN}",
    ),
    Detector(
        "address",
        _DIGIT,
        rf"(?<!\p{{L}})(?iu:{_SPANISH_STREETS})\.?{_ROMANCE_NAME},?\x20(?:n[º°o]\.?\x20?)?{_HOUSE_NUMBER}{_POSTCODE_AND_TOWN}",
    ),
    Detector(
        "name",
        None,
        rf"\p{{Lu}}(?<![\p{{L}}0-9].)\p{{Ll}}++(?:-\p{{L}}\p{{Ll}}++)?(?=\x20{_NAME_PARTICLE}?\p{{Lu}})"
        rf"(?<!{_build_alternation(f'{_TITLES} {_SENTENCE_OPENERS}')})"
        rf"(?:\x20\p{{Lu}}\.)?(?:[\x20-]{_NAME_PARTICLE}?{_CAPITALISED_WORD}){{1,2}}(?![\p{{L}}0-9])",
    ),
    Detector(
        "name",
        "[DMS][mrs]|Herr|Frau",
        rf"(?=\p{{Lu}})(?<=\b(?:Dr|Frau|Herr|Mme|Mrs?|Ms|Sra?)\.?\x20){_CAPITALISED_WORD}",
    ),
    # Secrets: long alphanumeric tokens, values assigned to password-like keys, and PEM private keys.
    Detector(
        "secret",
        _DIGIT,
        rf"(?<!{_KEY_CHAR})(?={_KEY_CHAR}{{16}})(?=[A-Za-z_+/-]*+[0-9])(?=[0-9_+/-]*+[A-Za-z])"
        rf"{_KEY_CHAR}++(?:\.{_KEY_CHAR}{{8,}}+){{0,2}}=*+",
    ),
    Detector(
        "secret",
        "[:=]",
        rf"""(?<=[:=]\x20?["']?)(?<=(?iu:{_SECRET_WORDS})["']?\x20?[:=]\x20?["']?)[^\s"',;]{{6,}}+""",
    ),
    Detector(
        "secret",
        _DIGIT,
        rf"-----BEGIN{_PEM_KEY_LABEL}[^-]*+(?:-(?!----)[^-]*+)*+-----END{_PEM_KEY_LABEL}",
    ),
)

_NUMERIC_KINDS = ("ip", "card", "phone", "ssn")

# Labelers in addition to `is_valid`: two use the candidate's format, three use gazetteers and five use its context.
LABELERS = (
    Signal(
        "usual_layout",
        1,
        "value",
        {
            ("email",): r"[(\[]at[)\]]|\x20at\x20.*\x20dot\x20",
            ("ip",): r"::|^(?:\w+:){7}\w+$",
            ("card",): r"^[0-9]{4}(?:[\x20.-][0-9]{4}){3}$",
            (
                "phone",
            ): r"^\([0-9]{3}\)\x20?[0-9]{3}-|^[0-9]{3}([.-])[0-9]{3}\1[0-9]{4}$|^0[0-9][\x20.][0-9]{2}\D",
            ("ssn",): "-",
            ("name",): rf"\x20(?:\p{{Lu}}\.\x20|O['’]|Ma?c\p{{Lu}}|{_NAME_PARTICLE})",
        },
    ),
    Signal(
        "lookalike",
        -1,
        "value",
        {
            ("ip",): r"^[0-9]{1,2}(?::[0-9]{2})++$|^(?:\w\w:){5}\w\w$",
            ("card",): r"^([0-9])(?:\D?\1)++$",
            ("phone",): r"^(?:19|20)[0-9]{2}\D(?:19|20)[0-9]{2}\D|^[0-9]++\.[0-9]++$",
            ("name",): r"(?<!\p{L})(\p{L}++)\x20\1(?!\p{L})",
            (
                "secret",
            ): r"^[<$*{\[]|^\p{L}\p{Ll}++\W?$|^[A-Z_]++$|^(.)\1++$|^[\w.]++[(\[]",
        },
    ),
    Signal(
        "known_start",
        1,
        "value",
        {
            ("name",): rf"^{_GIVEN_NAMES}[\x20-]",
            ("iban",): f"^{_IBAN_COUNTRY_CODES}",
            ("secret",): f"^{_KEY_PREFIXES}",
        },
    ),
    Signal(
        "known_end",
        1,
        "value",
        {
            ("name",): rf"[\x20-]{_SURNAMES}$",
            ("address",): (
                rf"\x20{_STREET_TYPES}(?:\x20|$)"
                rf"|(?iu:{_GERMAN_STREETS}\.?\x20[0-9]|\x20{_FRENCH_STREETS}\x20|^{_SPANISH_STREETS}\W)"
            ),
            ("email",): rf"\W{_EMAIL_TLDS}$",
        },
    ),
    Signal(
        "impersonal",
        -1,
        "value",
        {
            ("name",): (
                rf"\b(?:{_INSTITUTION_WORDS}|{_CALENDAR_WORDS})\b|^{_PLACE_PREFIXES}\x20|\p{{L}}{{4}}{_COMMON_SUFFIXES}\b"
            ),
            ("card",): "^[^2-6]",
        },
    ),
    Signal(
        "cue_before",
        1,
        "before",
        {
            ("email",): _build_cue_pattern(
                "contact correo courriel e-?mail mail reach write"
            ),
            ("ip",): _build_cue_pattern("address client host ip ipv6 login"),
            ("card",): _build_cue_pattern(
                "amex card carte karte kreditkarte mastercard tarjeta visa"
            ),
            ("phone",): _build_cue_pattern(
                "call cell dial fax mobile móvil phone tel tél telefon teléfono telephone téléphone"
            ),
            ("ssn",): _build_cue_pattern("security ssn taxpayer"),
            ("iban",): _build_cue_pattern("account compte cuenta iban konto transfer"),
            ("address",): _build_cue_pattern(
                "address deliver home lives? resides? ship"
            ),
            (
                "name",
            ): rf"(?iu)(?<!\p{{L}}){_build_alternation(f'{_TITLES} name regards signed sincerely')}(?:\x20is)?\W{{1,3}}\z",
            (
                "secret",
            ): rf"(?iu)(?:{_SECRET_WORDS}|auth|basic|bearer|credentials?|key)(?:\x20is|\x20was)?\W{{1,6}}\z",
        },
    ),
    Signal(
        "inside_sentence",
        1,
        "before",
        {
            (
                "name",
            ): rf"[\p{{Ll}},;]\x20\z|(?i:\b{_build_alternation(_ROLES)})[:,]\x20\z"
        },
        timid=True,
    ),
    Signal(
        "verb_after",
        1,
        "after",
        {("name",): rf"^(?:,?\x20{_VERBS}|['’]s|,\x20[0-9]{{2}})(?![\p{{L}}0-9])"},
        timid=True,
    ),
    Signal(
        "counter_cue",
        -1,
        "before",
        {
            _NUMERIC_KINDS: rf"[$€£#]\x20?\z|{_build_cue_pattern('build invoice isbn order part ref serial sku ticket tracking version')}",
            (
                "name",
            ): rf"(?iu)(?<!\p{{L}}){_build_alternation(f'{_DETERMINERS} {_PLACE_PREPOSITIONS}')}\x20\z",
            (
                "secret",
            ): rf"(?i)\b{_build_alternation('checksum commit digest hash md5 revision sha-?[0-9]* uuid')}\W{{1,6}}\z",
        },
    ),
    Signal(
        "unit_after",
        -1,
        "after",
        {
            _NUMERIC_KINDS: rf"^\x20?{_build_alternation('bytes dollars EUR euros items kg km people times units USD')}\b",
            ("name",): rf"^,?\x20{_INSTITUTION_WORDS}\b",
        },
    ),
)

# These signals do not vote. The final classifier learns their weights from the labelers' consensus.
FEATURE_SIGNALS = (
    Signal("after_colon", 1, "before", {KINDS: r"[:=]\x20*\z"}),
    Signal("opens_sentence", 1, "before", {KINDS: r"(?:^|\n|[.!?]\x20)\z"}),
    Signal("closes_clause", 1, "after", {KINDS: r"^(?:[\n.,;)]|\z)"}),
)


def build_hashed_features(value: Column, before: Column, after: Column) -> list[Column]:
    """Return the classifier features to hash: a candidate's shape, first and last word, suffix and adjacent words."""
    shape = value
    for pattern, replacement in [(r"\p{Lu}+", "X"), (r"\p{Ll}+", "x"), ("[0-9]+", "9")]:
        shape = regexp_replace(shape, pattern, replacement)
    return [
        shape,
        substring_index(value, " ", 1),
        substring_index(value, " ", -1),
        right(value, lit(3)),
        lower(regexp_extract(before, r"\p{L}*+\P{L}{0,3}\z", 0)),
        lower(regexp_extract(after, r"^\P{L}{0,3}\p{L}*+", 0)),
    ]


def is_valid(kind: Column, value: Column) -> Column:
    """Return whether a candidate passes the checksum or range checks for its kind, or null if none apply."""
    digits = regexp_replace(value, "[^0-9]+", "")
    octets_in_range = forall(
        split(value, r"\."),
        lambda octet: coalesce(octet.try_cast("int") <= 255, lit(False)),
    )
    return (
        when((kind == "email") & value.contains("@"), True)
        .when((kind == "ip") & value.contains("."), octets_in_range)
        .when(
            kind == "card",
            when(length(digits).between(12, 19), _passes_luhn(digits)).otherwise(False),
        )
        .when((kind == "phone") & value.startswith("+"), length(digits).between(9, 15))
        .when((kind == "ssn") & value.rlike("^(?:000|666|9)|^....00|0000$"), False)
        .when(kind == "iban", _passes_mod_97(replace(value, lit(" "))))
    )


def _passes_luhn(digits: Column) -> Column:
    def to_luhn_value(digit: Column, index: Column) -> Column:
        return (
            when(index % 2 == 1, translate(digit, "123456789", "246813579"))
            .otherwise(digit)
            .cast("int")
        )

    luhn_values = transform(split(reverse(digits), ""), to_luhn_value)
    return aggregate(luhn_values, lit(0), lambda acc, value: acc + value) % 10 == 0


def _passes_mod_97(iban: Column) -> Column:
    def update_remainder(remainder: Column, character: Column) -> Column:
        return (
            concat(remainder.cast("string"), conv(character, 36, 10)).cast("int") % 97
        )

    return (
        aggregate(
            split(regexp_replace(iban, "^(....)(.*)", "$2$1"), ""),
            lit(0),
            update_remainder,
        )
        == 1
    )
