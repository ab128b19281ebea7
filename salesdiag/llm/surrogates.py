"""Replace personal data in documents by keyed, type-consistent surrogates.

Every detected entity is a number within the set of values of its own format: a
phone number among those with the same punctuation, a given name among those of the
same gender and script. A keyed Feistel permutation puts that set into a secret ring, and
the next value in the ring is the surrogate. So the same entity gets the same surrogate in
every document (coreference), different entities get different ones (distinctness), nothing
keeps its value, and no table of replacements has to be kept. Names outside the lists are
respelled; a result that collides with a listed name moves on in the ring.
"""

from __future__ import annotations

import re
import secrets
from collections.abc import Callable, Iterator
from functools import lru_cache
from hashlib import blake2b
from math import isqrt

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesdiag.llm.common import small_slices
from salesdiag.sources.schema import read_table

# Common given names by script and gender; a name is replaced by one of its own row.
GIVEN_NAMES = {
    ("latin", "female"): "Alice Amelia Anna Barbara Carla Charlotte Claire Elena Emily Emma Fatima Hannah Helen Ingrid Isabel Julia Karen Laura Linda Lucia Maria Marie Mary Monika Nancy Olivia Patricia Petra Sarah Sofia Sophie Susan Ursula Valentina".split(),
    ("latin", "male"): "Ahmed Alexander Andrew Antonio Carlos Charles Daniel David Diego Edward Felix Frank Georg George Hans Henri Jack James Javier John Jonas Joseph Juan Louis Luca Martin Michael Oliver Omar Pablo Paul Peter Pierre Robert Stefan Thomas William".split(),
    ("cyrillic", "female"): "Анна Дарья Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна".split(),
    ("cyrillic", "male"): "Александр Алексей Андрей Борис Владимир Дмитрий Иван Михаил Николай Сергей".split(),
}
LISTED = {name: names for names in GIVEN_NAMES.values() for name in names}
# Further given names that tell a person. They are respelled, with the ending that marks gender kept.
MORE_NAMES = set(
    "Aaron Abdul Abdullah Abigail Adam Adriana Adrian Agnieszka Aisha Akira Alan Albert Alberto Alejandra Alejandro Alessandro Alessia Alexandra Alexandre Alfred Ali Alicia Amanda Amir Amy Ana Anders Andrea Andreas Andrei Andrzej Angela Anita Anja Anthony Antoine Anton Arjun Arthur Astrid Ayşe "
    "Beatriz Benjamin Bernard Bernd Birgit Björn Brandon Brenda Brian Brigitte Bruno Camille Carmen Carol Caroline Catherine Cécile Céline Christian Christina Christine Christoph Christopher Claudia Claude Cristina Cynthia Daniela Danielle Deborah Deepak Denise Dennis Diana Dieter Dietmar Dmitri Donald Donna Dorothy Douglas "
    "Eduardo Elizabeth Elisabeth Eleanor Enrique Eric Erik Esther Ethan Eva Evelyn Fabio Federico Fernanda Fernando Florian Francesca Francesco Francisco François Françoise Friedrich Fritz Gabriel Gabriela Gary Gerald Gerhard Giovanni Giulia Giuseppe Gloria Gonzalo Gregory Guillaume Guillermo Gustavo Günter Günther "
    "Hassan Heather Heinrich Heinz Helga Helmut Henrik Henry Hiroshi Hugo Hussein Ian Ibrahim Ignacio Igor Ines Irina Isabella Isabelle Ivan Jacob Jacques Jakob Jan Jane Janet Jason Jean Jeffrey Jennifer Jens Jeremy Jessica Joan Joanna Joaquín Johan Johann Johannes Jonathan Jorge José Joseph Joshua Joyce Judith Julie Julien Justin Jürgen "
    "Karin Karl Katarzyna Katherine Kathleen Katrin Keith Kelly Kenji Kenneth Kevin Khalid Kimberly Klaus Krzysztof Kumar Lakshmi Lars Lauren Laurent Lawrence Leila Leon Lisa Lorenzo Lucas Luis Lukas Łukasz Magdalena Małgorzata Manuel Manfred Marco Marcel Margaret Marina Mario Marion Mark Markus Marta Martha Martina Mateo Matteo Matthew Matthias Maurice Megan Mehmet Melissa Michelle Miguel Mohamed Mohammed Muhammad Mustafa "
    "Nadia Natalia Natalie Nathalie Nathan Nicholas Nicolas Nicole Nikolai Nina Noah Nora Olga Oscar Otto Paola Pamela Patrick Paula Pavel Pedro Philip Philippe Piotr Priya Rachel Rafael Rahul Rajesh Ralph Ramón Raymond Rebecca Renate Ricardo Richard Roberto Roger Roland Ronald Rosa Ruth Ryan Sabine Salma Samantha Samuel Sandra Sandeep Sanjay Santiago Sara Scott Sean Sebastian Sébastien Sergei Sergio Sharon Shirley Silvia Simon Sofía Stephanie Stephen Steven Sunita Suresh Susanne Svetlana Sven "
    "Takashi Tatiana Teresa Theodore Theresa Thorsten Timothy Tobias Tomasz Tomás Torsten Ulrich Uwe Valeria Vanessa Vera Vicente Vijay Virginia Vladimir Walter Werner Wolfgang Xavier Yasmin Yolanda Youssef Yuki Yuri Yves Zofia "
    "Алина Алла Анастасия Антон Артём Вадим Валентина Валерий Вера Виктор Виктория Виталий Галина Георгий Денис Евгений Евгения Игорь Илья Кирилл Константин Ксения Лариса Людмила Максим Марина Надежда Никита Олег Павел Пётр Роман Семён Тамара Юлия Юрий Яна".split()
)
# Symbols that may stand for each other, so that a made-up word stays pronounceable.
ALPHABETS = ("0123456789", "aeiou", "bcdfghjklmnpqrstvwxyz", "AEIOU", "BCDFGHJKLMNPQRSTVWXYZ", "аеиоуыэюя", "бвгджзклмнпрстфхцчшщ", "АЕИОУЭЮЯ", "БВГДЖЗКЛМНПРСТФХЦЧШЩ")
# Names in Han characters exchange them within the common block.
HAN = "".join(map(chr, range(0x4E00, 0x9FA6)))
PLACE = {c: (alphabet, i) for alphabet in ALPHABETS for i, c in enumerate(alphabet)}
HEX = {c: ("0123456789abcdef", i) for i, c in enumerate("0123456789abcdef")} | {c: ("0123456789ABCDEF", i) for i, c in enumerate("ABCDEF", 10)}

ENTITY = re.compile(
    r"(?P<email>[\w.%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,})"
    # Access tokens that begin with a mark of their service.
    r"|\b(?P<token>(?:gh[pousr]_|github_pat_|glpat-|sk-|xox[abps]-|AKIA)[A-Za-z0-9_-]{16,})"
    r"|(?<![\w.])(?:(?P<secret>(?=[0-9A-Fa-f]*[A-Fa-f])(?=[0-9A-Fa-f]*\d)[0-9A-Fa-f]{32,})"
    r"|(?P<address>\d{1,3}(?:\.\d{1,3}){3})(?!\.?\d)"
    r"|(?P<card>\d(?:[ -]?\d){12,18})"
    r"|(?P<social>\d{3}-\d{2}-\d{4})"
    # After a country code digits stand in any groups; +1 and +7 have ten of them.
    r"|(?P<phone>\+[17](?:[ \xa0\u202f().\/-]{0,2}\d){10}|\+\d(?:[ \xa0\u202f().\/-]{0,2}\d){7,15}|(?:\(\d{2,4}\)|\d{2,4})[ .-]\d{3}[ .-]?\d{3,4}))(?!\w)"
)
IBAN = re.compile(r"\b[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b")
# Digits in groups of three are an amount, not a phone number.
AMOUNT = re.compile(r"\d{1,3}(?:[ .]\d{3})+")
EXTENDED = [chr(c) for c in range(0x100, 0x250)]
CAPITAL = "A-ZÀ-ÖØ-ÞА-ЯЁ" + "".join(c for c in EXTENDED if c.isupper())
SMALL = "a-zß-öø-ÿа-яё" + "".join(c for c in EXTENDED if c.islower())
TITLES = set("Mr Mrs Ms Miss Dr Prof Professor Doctor Herr Frau Monsieur Madame Mme Mlle Señor Señora Sr Sra Srta Signor Signora Господин Госпожа".split())
WORD = rf"(?:[{CAPITAL}]['’])?(?:Mc|Mac)?[{CAPITAL}][{SMALL}]+(?:-[{CAPITAL}][{SMALL}]+)?"
# A look-ahead, so that a title, a given and a family name form two pairs.
PERSON = re.compile(rf"\b(?=([{CAPITAL}][{SMALL}]+(?:-[{CAPITAL}][{SMALL}]+)?)(\.?) (?:[{CAPITAL}]\. )?(?:(?:van|von|de|del|der|den|la|di|da|dos|bin|al) ){{0,2}}({WORD})\b)")
# Words that introduce a name, whatever the name is.
INTRODUCED = re.compile(
    r"\b(?:[Mm]y name is|[Ss]igned by|[Mm]ein Name ist|[Ii]ch heiße|[Jj]e m['’]appelle|[Mm]e llamo|[Mm]i nombre es|[Мм]еня зовут|(?:[Ff]ull |[Ll]ast |[Ff]irst )?[Nn]ame:|[Aa]uthor:|[Cc]ontact:)"
    rf" ({WORD}(?: (?:[{CAPITAL}]\. )?{WORD}){{0,2}})\b"
)
INTRODUCED_HAN = re.compile(r"(?:我叫|我的名字是|姓名[::] ?|联系人[::] ?)([\u4e00-\u9fa5]{2,4})(?![\u4e00-\u9fa5])")
# A name in front of its email address.
ADDRESSED = re.compile(rf"\b({WORD}(?: (?:[{CAPITAL}]\. )?{WORD}){{1,2}}),? [<(\[]?$")
SIGNS = re.compile(r"[0-9@]")


def permuted(value: int, size: int, key: bytes, back: bool = False) -> int:
    """A keyed permutation of 0 .. size-1, or its inverse: a Feistel network over pairs of
    digits in base ``ceil(sqrt(size))``, repeated while it leaves the range."""
    base = isqrt(max(size - 1, 0)) + 1
    while True:
        left, right = divmod(value, base)
        for turn in reversed(range(6)) if back else range(6):
            mark = blake2b(b"%d|%d|%d" % (turn, left if back else right, size), key=key, digest_size=32).digest()
            shift = int.from_bytes(mark, "big")
            left, right = ((right - shift) % base, left) if back else (right, (left + shift) % base)
        value = left * base + right
        if value < size:
            return value


def next_in_ring(value: int, size: int, key: bytes) -> int:
    """The value after ``value`` in a secret ring of 0 .. size-1. Never the same one, unless it is alone."""
    return permuted((permuted(value, size, key) + 1) % size, size, key, back=True)


def respelled(text: str, key: bytes, places: dict[str, tuple[str, int]] = PLACE) -> str:
    """``text`` with every known symbol replaced by one of the same kind."""
    place = lambda c: places.get(c) or ((HAN, ord(c) - ord(HAN[0])) if HAN[0] <= c <= HAN[-1] else None)
    known = [p for c in text if (p := place(c))]
    value, size = 0, 1
    for alphabet, at in known:
        value, size = value * len(alphabet) + at, size * len(alphabet)
    value, new = next_in_ring(value, size, key), []
    for alphabet, _ in reversed(known):
        value, at = divmod(value, len(alphabet))
        new.append(alphabet[at])
    return "".join(new.pop() if place(c) else c for c in text)


def with_digits(text: str, digits: str) -> str:
    """``text`` with its digits replaced in order."""
    left = iter(digits)
    return re.sub(r"\d", lambda _: next(left), text)


def check_digit(digits: str) -> str:
    """The digit that makes a card number of ``digits`` valid (Luhn)."""
    doubled = [int(c) * 2 for c in digits[::-2]]
    return str(-(sum(x - 9 * (x > 9) for x in doubled) + sum(map(int, digits[-2::-2]))) % 10)


def new_card(text: str, key: bytes) -> str:
    """Keeps the first digit, the length and whether the check digit is right."""
    digits = re.sub(r"\D", "", text)
    right = check_digit(digits[:-1]) == digits[-1]
    middle = respelled(digits[1:-1], key)
    last = int(check_digit(digits[0] + middle))
    off = (int(digits[-1]) - int(check_digit(digits[:-1]))) % 10
    return with_digits(text, digits[0] + middle + str(last if right else (last + off) % 10))


def new_address(text: str, key: bytes) -> str:
    """An IPv4 address stays within unicast, reserved or zero addresses."""
    parts = [int(x) for x in text.split(".")]
    if max(parts) > 255:
        return text
    low, high = next((a, b) for a, b in ((0, 1), (1, 224), (224, 256)) if a <= parts[0] < b)
    value = int.from_bytes(bytes(parts), "big") - (low << 24)
    return ".".join(map(str, ((low << 24) + next_in_ring(value, (high - low) << 24, key)).to_bytes(4, "big")))


def new_email(text: str, key: bytes) -> str:
    body, dot, top = text.rpartition(".")
    return respelled(body, key) + dot + top


def new_phone(text: str, key: bytes) -> str:
    """Keeps a country code."""
    code = re.match(r"\+\d{1,3}(?=[ .(-])", text)
    at = code.end() if code else 0
    return text[:at] + respelled(text[at:], key)


def new_secret(text: str, key: bytes) -> str:
    """Keeps upper case."""
    return respelled(text.lower(), key, HEX).upper() if text.isupper() else respelled(text, key, HEX)


def new_token(text: str, key: bytes) -> str:
    """Keeps the mark of the service."""
    mark = re.match(r"AKIA|sk-|github_pat_|glpat-|\w{3,4}?[_-]", text)[0]
    return mark + respelled(text[len(mark) :], key)


def remainder(account: str) -> int:
    """Remainder by 97 of an international account number; 1 for a valid one."""
    plain = account.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in plain[4:] + plain[:4])) % 97


def new_iban(text: str, key: bytes) -> str:
    """Keeps the country and has valid check digits."""
    body = respelled(text[4:], key)
    return f"{text[:2]}{98 - remainder(text[:2] + '00' + body):02d}{body}"


def new_given(text: str, key: bytes) -> str:
    names = LISTED[text]
    return names[next_in_ring(names.index(text), len(names), key)]


def new_name(text: str, key: bytes) -> str:
    """Keeps the last letter, which often marks gender, and is never a listed name."""
    while True:
        last = "" if HAN[0] <= text[-1] <= HAN[-1] else text[-1]
        text = respelled(text[: len(text) - len(last)], key) + last
        if text not in LISTED:
            return text


MAKERS: dict[str, Callable[[str, bytes], str]] = {
    "email": new_email,
    "secret": new_secret,
    "address": new_address,
    "card": new_card,
    "social": respelled,
    "phone": new_phone,
    "given": new_given,
    "family": new_name,
    "token": new_token,
    "iban": new_iban,
}


@lru_cache(1 << 16)
def surrogate(kind: str, text: str, key: bytes) -> str:
    return MAKERS[kind](text, blake2b(kind.encode(), key=key, digest_size=32).digest())


def personal(kind: str, text: str) -> bool:
    """Whether a number found as ``kind`` can be one. Cards have 15, 16 or 19 digits; numbers of
    another length count only with a card's first digit and check digit."""
    if kind == "phone":
        return not AMOUNT.fullmatch(text)
    digits = re.sub(r"\D", "", text)
    return kind != "card" or len(digits) in (15, 16, 19) or (digits[0] in "3456" and check_digit(digits[:-1]) == digits[-1] and not AMOUNT.fullmatch(text))


def entities(text: str) -> list[tuple[int, int, str]]:
    """Start, end and kind of every entity. Names count where a known given name or a
    title stands before a capitalised word, after words that introduce a name, and in
    front of an email address; then each part counts by itself in the whole text."""
    found: list[tuple[int, int, str]] = []
    if SIGNS.search(text):
        found = [(m.start(), m.end(), "iban") for m in IBAN.finditer(text) if remainder(m[0]) == 1]
        accounts = found.copy()
        found += [
            (m.start(), m.end(), m.lastgroup)
            for m in ENTITY.finditer(text)
            if personal(m.lastgroup, m[0]) and not any(a < m.end() and m.start() < b for a, b, _ in accounts)
        ]
    parts: list[str] = []
    for m in PERSON.finditer(text):
        if m[1] in TITLES:
            parts.append(m[3])
        elif not m[2] and (m[1] in LISTED or m[1] in MORE_NAMES):
            parts += [m[1], m[3]]
    for m in INTRODUCED.finditer(text):
        parts += re.findall(WORD, m[1])
    han = set(INTRODUCED_HAN.findall(text))
    for a, _, kind in found:
        if kind == "email" and (m := ADDRESSED.search(text, max(0, a - 80), a)):
            parts += re.findall(WORD, m[1])
    names = {part: "given" if part in LISTED else "family" for part in [*parts, *han] if part not in TITLES}
    if names:
        either = "|".join(re.escape(n) if n in han else rf"\b{re.escape(n)}\b" for n in sorted(names, key=len, reverse=True))
        taken = found.copy()
        found += [
            (m.start(), m.end(), names[m[0]])
            for m in re.finditer(either, text)
            if not any(a < m.end() and m.start() < b for a, b, _ in taken)
        ]
    return sorted(found)


def pseudonymised(text: str, key: bytes) -> tuple[str, int]:
    """The text with surrogates, and how many entities it holds."""
    found = entities(text)
    if not found:
        return text, 0
    out, at = [], 0
    for a, b, kind in found:
        out += [text[at:a], surrogate(kind, text[a:b], key)]
        at = b
    return "".join(out) + text[at:], len(found)


def replace_personal_data(docs: DataFrame, key: str, text_col: str = "text") -> DataFrame:
    """``docs`` with surrogates in ``text_col`` and the number of entities in ``entities``.

    Emails, phone, card, account and social security numbers, IPv4 addresses, access tokens,
    long hexadecimal secrets and personal names are replaced; everything else, and every text
    without them, stays as it is. ``key`` must be kept secret: whoever has it can undo the
    replacement. NULL texts stay NULL with 0 entities. Other columns and repeated rows
    pass through; a column already called ``entities`` is replaced.
    """
    docs = docs.withColumn(text_col, F.col(text_col).cast("string")).drop("entities")
    secret = blake2b(key.encode(), digest_size=32).digest()
    at = docs.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_slices(batches, text_col):
            done = [(None, 0) if t is None else pseudonymised(t, secret) for t in batch.column(at).to_pylist()]
            columns = batch.columns
            columns[at] = pa.array([t for t, _ in done], batch.schema.field(at).type)
            yield pa.RecordBatch.from_arrays([*columns, pa.array([n for _, n in done], pa.int32())], [*batch.schema.names, "entities"])

    schema = docs.withColumn("entities", F.lit(0)).schema
    return docs.mapInArrow(run, schema)


def session_key(spark: SparkSession) -> str:
    """The key set as ``spark.salesdiag.surrogates.secret``, or a new one that nobody keeps. Set
    it to get the same surrogates in every run."""
    return spark.conf.get("spark.salesdiag.surrogates.secret", None) or secrets.token_hex(32)


def personal_data_surrogates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents with personal data replaced: id, text and number of entities."""
    return replace_personal_data(read_table(spark, tables_dir, "documents").select("doc_id", "text"), session_key(spark))
