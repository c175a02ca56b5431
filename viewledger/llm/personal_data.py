"""Regex patterns and word lists for detecting personal data (PII) in text.

The patterns are Java regular expressions for Spark's built-in functions. Every quantifier is
bounded or possessive, so matching takes linear time and cannot overflow the stack on long texts.
"""

# Common given names by script and gender. Each name is replaced by another from the same list.
GIVEN_NAMES = {
    (
        "Latin",
        "female",
    ): """Alice Amelia Anna Barbara Camille Carmen Charlotte Claire Elena
        Elizabeth Emily Emma Fatima Greta Isabel Jane Jennifer Jessica Julia Karen Laura Linda Lisa
        Lucía Margaret Maria Marie Mary María Monika Nathalie Olivia Patricia Priya Sabine Sarah
        Sofia Sophie Susan Ursula""".split(),
    (
        "Latin",
        "male",
    ): """Ahmed Alejandro Andreas Antonio Bob Carlos Charles Daniel David Diego
        François George Hans Henry Jacques James Javier John Joseph José Juan Jürgen Klaus Louis
        Lukas Matthew Michael Miguel Mohammed Nicolas Oliver Pablo Paul Peter Pierre Richard Robert
        Stefan Thomas William""".split(),
    (
        "Cyrillic",
        "female",
    ): """Анастасия Анна Дарья Екатерина Елена Ирина Мария Наталья Ольга
        Светлана Татьяна Юлия""".split(),
    (
        "Cyrillic",
        "male",
    ): """Александр Алексей Андрей Борис Владимир Дмитрий Иван Максим Михаил
        Николай Павел Сергей""".split(),
    ("Greek", "female"): "Αικατερίνη Βασιλική Δήμητρα Ελένη Μαρία Σοφία".split(),
    (
        "Greek",
        "male",
    ): "Γεώργιος Δημήτριος Ιωάννης Κωνσταντίνος Νικόλαος Παναγιώτης".split(),
}

# Honorifics. A capitalised word following one is treated as a name.
TITLES = (
    """Mr Mrs Ms Miss Dr Prof Herr Frau Monsieur Madame Mme Mlle Señor Señora Sr Sra
    господин госпожа г-н г-жа κύριος κυρία""".split()
)

# Family name suffixes that indicate gender. They are preserved when a name is replaced.
GENDERED_SUFFIXES = (
    """ова ева ина ская ов ев ин ский ος ου ης ας ova eva ov ev ová ska ski dóttir
    son""".split()
)

# Street types: after the name (English), as its suffix (German), or before it (French, Spanish).
STREET_TYPES_ENGLISH = (
    "Street|Avenue|Boulevard|Road|Lane|Drive|Court|Place|Square|Terrace|Ave|Blvd|Rd|St"
)
STREET_SUFFIXES_GERMAN = "straße|strasse|gasse|allee|platz|weg"
STREET_PREFIXES_FRENCH = "rue|avenue|boulevard|chemin|impasse|quai"
STREET_PREFIXES_SPANISH = "Calle|Avenida|Paseo|Plaza"

# Labels that precede a credential, and prefixes that identify one without a label.
SECRET_LABELS = (
    r"token|secret|password|passwd|api[_-]?key|access[_-]?key|secret[_-]?key"
)
SECRET_PREFIXES = r"AKIA|gh[pousr]_|sk[-_](?:live_|test_)?|xox[bp]-"

# Scripts written without spaces have no cased letters, so entities directly adjacent to them match.
WORD_START = r"(?<![\p{LC}\d_])"
WORD_END = r"(?![\p{LC}\d_])"

_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_HEXTET = r"[0-9A-Fa-f]{1,4}"
_CREDENTIAL = r"(?=[\w+/-]{0,63}\d)[\w+/-]{8,}+"
_HOUSE_NUMBER = r"\d{1,5}+[A-Za-z]?"
_PARTICLE = r"(?:de la |del |des |de |du )?"

NAME_PATTERN = r"\p{Lu}\p{Ll}{1,40}+"
# Matches only the street type within an address.
STREET_TYPE_PATTERN = (
    rf" (?:{STREET_TYPES_ENGLISH})$|(?:{STREET_SUFFIXES_GERMAN}) (?=\d)"
    rf"|(?: (?:{STREET_PREFIXES_FRENCH})|^(?:{STREET_PREFIXES_SPANISH})) {_PARTICLE}"
)

# Patterns by entity type. If several match, the first takes precedence.
PATTERNS_BY_KIND = {
    "email": r"[\p{LC}\d_][\p{LC}\d._%+'-]{0,127}+@(?:[\p{LC}\d-]{1,63}+\.){1,8}\p{LC}{2,24}+",
    "ipv4": rf"(?=\d)(?<!\d\.)(?:{_OCTET}\.){{3}}{_OCTET}(?!\.\d)",
    "card": r"(?<!\d\.)\d{15,16}|\d{4}(?: \d{4}){3}|\d{4}(?:-\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5}",
    "ssn": r"\d{3}-\d\d-\d{4}",
    "phone": (
        r"(?:\+1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[ .-]\d{4}"
        r"|\+\d{1,3}(?:[ .-]?\(\d{1,4}\))?(?:[ .-]?\d){7,12}"
    ),
    "iban": r"[A-Z]{2}\d\d(?: ?[A-Z\d]{4})(?: ?(?=[A-Z]{0,3}\d)[A-Z\d]{4}){2,6}(?: ?\d{1,3})?",
    "ipv6": (
        rf"(?=[0-9A-Fa-f]{{4}}:)(?=[A-Fa-f:]{{0,38}}\d){_HEXTET}"
        rf"(?:(?::{_HEXTET}){{7}}|(?::{_HEXTET}){{0,5}}:(?::{_HEXTET}){{1,6}})"
    ),
    "mac": r"[0-9A-Fa-f]{2}(?::[0-9A-Fa-f]{2}){5}",
    "address": (
        rf"(?=\d)(?<!\d[.,]){_HOUSE_NUMBER} (?:(?:{NAME_PATTERN} ){{1,3}}(?:{STREET_TYPES_ENGLISH})"
        rf"|(?:{STREET_PREFIXES_FRENCH}) {_PARTICLE}{NAME_PATTERN}(?:[ -]{NAME_PATTERN}){{0,2}})"
        rf"|{NAME_PATTERN}(?= \d)(?<={STREET_SUFFIXES_GERMAN}) {_HOUSE_NUMBER}"
        rf"|(?=\p{{Lu}})(?:{STREET_PREFIXES_SPANISH}) {_PARTICLE}(?:{NAME_PATTERN},? ){{1,3}}{_HOUSE_NUMBER}"
    ),
}

_SECRET_PATTERN = (
    rf"""(?<=[:="']|[:=] )(?<=(?i:{SECRET_LABELS})["']? ?[:=] ?["']?){_CREDENTIAL}"""
    rf"|(?:{SECRET_PREFIXES})(?=[\w-]{{16}}){_CREDENTIAL}"
)

IDENTIFIER_PATTERN = "|".join([*PATTERNS_BY_KIND.values(), _SECRET_PATTERN])

_GIVEN_NAME_PATTERN = "|".join(name for names in GIVEN_NAMES.values() for name in names)
_TITLE_PATTERN = rf"(?:{'|'.join(TITLES)})\.? "
# A known given name plus a family name, or a title plus one or two names. Group 1 captures the names.
PERSON_PATTERN = (
    rf"(?=[\p{{LC}}-]{{2,12}}+\.? \p{{Lu}})(?:{_TITLE_PATTERN}|(?=(?:{_GIVEN_NAME_PATTERN}) {NAME_PATTERN}))"
    rf"(?!{_TITLE_PATTERN})((?:(?:{_GIVEN_NAME_PATTERN}) ){{0,2}}{NAME_PATTERN}(?:[ -]{NAME_PATTERN})?)"
)
