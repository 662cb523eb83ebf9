"""PII entity definitions: regex patterns, name lexicons and surrogate alphabets."""

import re
import string
from collections.abc import Mapping
from dataclasses import dataclass
from functools import cached_property
from itertools import groupby

# Common given names by script and gender, excluding names that are also common words.
GIVEN_NAMES = {
    ("Latin", "female"): (
        "Alice Amanda Barbara Camille Carmen Catherine Claudia Elizabeth Emily Emma Fatima Hannah "
        "Ingrid Isabel Jane Jennifer Jessica Julia Karen Laura Linda Lisa Lucia Margaret Maria "
        "Marie Mary Monika Nathalie Olivia Patricia Sabine Sarah Sofia Sophie Susan Ursula"
    ),
    ("Latin", "male"): (
        "Ahmed Alejandro Andrew Antonio Carlos Charles Christopher Daniel David Edward George "
        "Henry Jacques James Javier John Joseph Juan Klaus Luis Manuel Matthew Michael Miguel "
        "Pablo Paul Peter Philippe Pierre Richard Robert Stefan Steven Thomas William Wolfgang"
    ),
    (
        "Cyrillic",
        "female",
    ): "Анна Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна",
    (
        "Cyrillic",
        "male",
    ): "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Сергей",
    ("Greek", "female"): "Αικατερίνη Βασιλική Δήμητρα Ελένη Ιωάννα Μαρία",
    ("Greek", "male"): "Γεώργιος Δημήτριος Ιωάννης Κωνσταντίνος Νικόλαος Παναγιώτης",
    ("Arabic", "female"): "خديجة زينب عائشة فاطمة ليلى مريم",
    ("Arabic", "male"): "أحمد إبراهيم إسماعيل محمد مصطفى يوسف",
    ("Hebrew", "female"): "אביגיל אסתר לאה רבקה רחל",
    ("Hebrew", "male"): "אברהם אהרון יוסף יעקב משה",
}

# Honorifics. A capitalised word that follows one is treated as a name.
TITLES = "Mr Mrs Ms Miss Dr Prof Herr Frau Monsieur Madame Mme Mlle Señor Señora Sr Sra г-н г-жа"

# Name particles and the articles that can follow them. Neither is replaced.
PARTICLES = "bin da de del della di dos du ibn ter van von"
PARTICLE_ARTICLES = "den der la las los"

# Gendered surname suffixes, which are preserved in surrogates.
SURNAME_ENDINGS = "ová ova ov eva ev ska ski ская ский ова ов ева ев ина ин οπούλου όπουλος άκης άκη ίδης ίδου"

# Per script, the two character sets that alternate in a synthetic word: consonants and vowels, or
# syllables for non-alphabetic scripts.
ALPHABETS = {
    "Latin": ("bcdfghjklmnprstvwz", "aeiou"),
    "Cyrillic": ("бвгджзклмнпрстфхчш", "аеиоу"),
    "Greek": ("βγδζθκλμνξπρτφχ", "αειου"),
    "Arabic": ("بتجحدرزسشصطعفقكلمنه", "اوي"),
    "Hebrew": ("בגדזחטלסקרשת", "אוי"),
    "Han": ("王李张刘陈杨黄赵吴周", "文华明国平安宁永新中"),
    "Hiragana": ("かきくけこさしすせそ", "なにぬねのまみむめも"),
    "Katakana": ("カキクケコサシスセソ", "ナニヌネノマミムメモ"),
    "Hangul": ("김이박최정강조윤장임", "민서준지현우수영진호"),
}


@dataclass(frozen=True)
class EntityType:
    """A PII entity type. `prefix` and `suffix` match the format parts of a mention to preserve.

    Types that can start with a lowercase letter define a `cue`: a prefilter pattern that occurs in
    every mention and starts with a rarer character, so that a scan can skip ordinary words.
    """

    name: str
    pattern: str
    prefix: str = ""
    suffix: str = ""
    cue: str | None = None


def build_trie_regex(*word_lists: str) -> str:
    """Build a regex matching any listed word, structured as a trie to stay fast on long lists."""

    def build_subpattern(words: list[str]) -> str:
        if len(words) == 1:
            return re.escape(words[0])
        alternatives = (
            re.escape(first_char) + build_subpattern([word[1:] for word in group])
            for first_char, group in groupby(words, lambda word: word[:1])
        )
        return f"(?:{'|'.join(alternatives)})"

    words = sorted(set(" ".join(word_lists).split()))
    return build_subpattern(words) if words else "(?!)"


# Thai, kana, Han and Hangul, which put no space between a word and a number or an address.
_UNSPACED_SCRIPT_RANGES = r"ก-๎ぁ-ヿ㐀-鿿가-힣"
_WORD_CHAR = rf"[\p{{L}}\p{{N}}&&[^{_UNSPACED_SCRIPT_RANGES}]]"
WORD_START = f"(?<!{_WORD_CHAR})"
WORD_END = f"(?!{_WORD_CHAR})"
_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_SECRET_NAME = r"(?i:password|passwd|secret|token|api[_-]?key)[\"']? ?"
_KEY_PREFIX = r"(?:AKIA|ASIA|gh[pousr]_|sk_live_|xox[abp]-)"
_CAPITALISED_WORD = r"(?:O'|Mc)?\p{Lu}\p{Ll}{1,30}+(?:-\p{Lu}\p{Ll}{1,30}+)?"
_INITIAL_OR_PARTICLE = rf"(?:(?:\p{{Lu}}\.){{1,3}}|{build_trie_regex(PARTICLES)}(?: {build_trie_regex(PARTICLE_ARTICLES)})?)"

# Tried in order at the start of each word. All quantifiers are bounded to keep matching linear.
ENTITY_TYPES = (
    EntityType(
        "email",
        rf"(?:{_WORD_CHAR}[._%+\-{_WORD_CHAR}]{{0,127}}+|[{_UNSPACED_SCRIPT_RANGES}]{{1,16}}+)@"
        rf"(?:[\p{{L}}\p{{N}}-]{{1,63}}+\.){{1,8}}"
        rf"(?:[\p{{L}}&&{_WORD_CHAR}]{{2,24}}+|\p{{L}}{{2,24}}+)",
        suffix=r"\.\p{L}+",
        cue=r"@[\p{L}\p{N}-]{1,63}+\.",
    ),
    EntityType(
        "secret",
        _SECRET_NAME + r"(?:= ?[\"']?|: ?[\"']|: ?(?=\p{Alpha}{0,64}\d))"
        r"\p{Alnum}[\p{Graph}&&[^\"',;<>]]{4,2048}\p{Alnum}",
        prefix=_SECRET_NAME + "[=:]",
        cue=f"[=:](?<={_SECRET_NAME}.)",
    ),
    EntityType(
        "access_key",
        _KEY_PREFIX + r"[\p{Alnum}-]{15,254}\p{Alnum}",
        prefix=_KEY_PREFIX,
        cue=f"(?=A){_KEY_PREFIX}|[_-](?<={_KEY_PREFIX})",
    ),
    EntityType(
        "iban",
        r"[A-Z]{2}\d\d(?: ?[A-Z\d]{4})(?: ?\d{4}){2,6}(?: ?\d{1,3})?",
        prefix="[A-Z]{2}",
    ),
    EntityType(
        "card",
        r"(?<!\d\.)(?:\d{14,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5})",
        prefix=r"\d",
    ),
    EntityType("ssn", r"\d{3}-\d\d-\d{4}"),
    EntityType("ipv4", rf"(?<!\d\.)(?:{_OCTET}\.){{3}}{_OCTET}(?!\.\d)"),
    EntityType(
        "ipv6",
        r"\p{XDigit}{1,4}+(?::\p{XDigit}{1,4}+){7}",
        cue=r"(?::\p{XDigit}{1,4}+){7}",
    ),
    EntityType(
        "phone",
        r"(?:\+?1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[ .-]\d{4}"
        r"|\+\d{1,3}(?: ?\(\d{1,4}\))?(?:[ .-]?\d){7,12}",
        prefix=r"\+?1(?=(?:\D*\d){10}\z)|\+\d{1,3}(?=\D)|\+\d\d",
    ),
)
SURNAME = EntityType(
    "surname",
    _CAPITALISED_WORD,
    suffix=rf"(?<=..)(?iu:{build_trie_regex(SURNAME_ENDINGS)})",
)

# Characters that cannot start a cue in `ENTITY_TYPES`. Listed explicitly so that testing one is a
# single table lookup.
_PLAIN_CHARS = (
    string.ascii_lowercase
    + " \n.,;!?'\"#$%&)*/<>|"
    + "".join(map(chr, range(0xDF, 0x100)))
)


@dataclass(frozen=True)
class NameLexicon:
    """Space-separated word lists used to detect person names.

    A given name is replaced by another from the same list, so there is one per script and gender.
    """

    given_names: Mapping[tuple[str, str], str]
    titles: str

    def __post_init__(self):
        names = " ".join(self.given_names.values()).split()
        if any(len(name_list.split()) < 2 for name_list in self.given_names.values()):
            raise ValueError(
                "A list needs at least two given names, to stand in for each other"
            )
        if len(set(names)) < len(names):
            raise ValueError("A given name can be listed only once")
        if not all(name.isalpha() and name == name.capitalize() for name in names):
            raise ValueError(
                "A given name is one word of letters, with no capital but its first"
            )

    @cached_property
    def kinds(self) -> tuple[EntityType, ...]:
        """All entity types that can be detected without context."""
        given_name_pattern = self._past_plain + build_trie_regex(
            *self.given_names.values()
        )
        return *ENTITY_TYPES, EntityType("given_name", given_name_pattern)

    @cached_property
    def introduction(self) -> str:
        """Regex for a given name or title followed by up to three surnames, captured in group 1.

        A surname is any capitalised word not in the lexicon. Initials and particles may precede it.
        """
        given_name = build_trie_regex(*self.given_names.values())
        title = build_trie_regex(self.titles)
        surname = f"(?!{self._listed}{WORD_END}){_CAPITALISED_WORD}{WORD_END}"
        name_part = f"(?: {_INITIAL_OR_PARTICLE}){{0,3}} {surname}"
        return rf"{self._past_plain}{WORD_START}(?:{given_name}|{title}\.?)((?:{name_part}){{1,3}})"

    @cached_property
    def may_have_mention(self) -> str:
        """Prefilter regex that matches every text with a mention, with few false positives.

        Runs of characters that cannot start a cue are skipped in one step.
        """
        cue_patterns = "|".join(
            entity_type.cue for entity_type in ENTITY_TYPES if entity_type.cue
        )
        numeric_patterns = "|".join(
            entity_type.pattern for entity_type in ENTITY_TYPES if not entity_type.cue
        )
        any_cue = (
            rf"(?=[@=:_A-])(?:{cue_patterns})"
            rf"|(?=..?\d){WORD_START}(?:{numeric_patterns})"
            rf"|{self._listed}{WORD_END}"
        )
        return rf"(?s)\A(?:(?>{self._plain}+)|(?!{any_cue}).)*+."

    @cached_property
    def _listed(self) -> str:
        return build_trie_regex(*self.given_names.values(), self.titles)

    @cached_property
    def _plain(self) -> str:
        initials = {
            word[0]
            for word in " ".join([*self.given_names.values(), self.titles]).split()
        }
        return f"[{re.escape(''.join(c for c in _PLAIN_CHARS if c not in initials))}]"

    @property
    def _past_plain(self) -> str:
        return f"(?!{self._plain})"


DEFAULT_LEXICON = NameLexicon(GIVEN_NAMES, TITLES)
