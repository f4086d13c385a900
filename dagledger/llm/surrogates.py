"""Personal data replaced by surrogates of the same kind and form.

Every different e-mail address, IP address, phone number, card number and name
in the corpus gets one surrogate, derived from a secret key, so that mentions of
the same person stay connected across documents while the original cannot be
read back. Numbers go through a keyed permutation of all numbers of their form, so
no two can meet however many there are. Names and e-mail addresses are checked against
each other and against the real data; where two would be equal, longer ones
are drawn, of which there is no end. All steps are Spark expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dagledger.functions.binding import bound
from dagledger.llm.joins import beside_texts, with_values
from dagledger.session import staged

#: A word of a name: with inner capitals, apostrophes or hyphens, or an initial; small words stand only between others.
_WORD = r"(?:\p{Lu}\.|\p{Lu}(?:['’]?[\p{L}\p{M}]|-(?=\p{L}))+)"
_SMALL = r"(?:van|von|vom|zu|der|den|de|del|della|di|da|du|la|le|dos|bin|al|el|ter|ten)"
_NAME = rf"{_WORD}(?:\x20(?:{_SMALL}\x20){{0,2}}{_WORD}){{0,3}}"
#: Forms of address with the gender and script of the name that follows.
TITLES = (
    ("Mr", "male", "latin"), ("Mrs", "female", "latin"), ("Ms", "female", "latin"),
    ("Herr", "male", "latin"), ("Frau", "female", "latin"),
    ("Señor", "male", "latin"), ("Señora", "female", "latin"),
    ("Monsieur", "male", "latin"), ("Madame", "female", "latin"),
    ("господин", "male", "cyrillic"), ("госпожа", "female", "cyrillic"),
    ("Sir", "male", "latin"), ("Lord", "male", "latin"), ("Signor", "male", "latin"), ("Don", "male", "latin"),
    ("Miss", "female", "latin"), ("Lady", "female", "latin"), ("Dame", "female", "latin"), ("Mme", "female", "latin"),
    ("Mlle", "female", "latin"), ("Sra", "female", "latin"), ("Signora", "female", "latin"), ("Doña", "female", "latin"),
    ("Dr", "any", "latin"), ("Prof", "any", "latin"), ("Professor", "any", "latin"), ("Mx", "any", "latin"), ("Rev", "any", "latin"),
)
GIVEN = {
    ("male", "latin"): "Adam Bruno Carl David Emil Felix Hugo Ivan Jonas Leon Martin Oscar Paul Robin Simon Victor".split(),
    ("female", "latin"): "Anna Clara Diana Elena Emma Eva Greta Ines Julia Laura Lena Maria Nora Olivia Sara Vera".split(),
    ("any", "latin"): "Alex Andrea Charlie Dominique Eden Jamie Kai Kim Luca Marian Nico Quinn Rene Sascha Toni Yael".split(),
    ("male", "cyrillic"): "Антон Борис Глеб Денис Егор Иван Кирилл Максим Никита Олег Павел Роман Семён Тимур Фёдор Юрий".split(),
    ("female", "cyrillic"): "Алла Анна Вера Дарья Елена Жанна Зоя Ирина Лариса Мария Нина Ольга Полина Раиса Софья Юлия".split(),
}
FAMILY = {
    ("male", "latin"): "Abel Berg Costa Duran Engel Ferro Gomez Hahn Jansen Klein Lambert Moreau Novak Olsen Perez Roth".split(),
    ("male", "cyrillic"): "Белов Волков Громов Зайцев Киселёв Лебедев Морозов Новиков Орлов Павлов Соколов Титов Фролов Чернов Шилов Яшин".split(),
    ("female", "cyrillic"): "Белова Волкова Громова Зайцева Киселёва Лебедева Морозова Новикова Орлова Павлова Соколова Титова Фролова Чернова Шилова Яшина".split(),
}
FAMILY["female", "latin"] = FAMILY["any", "latin"] = FAMILY["male", "latin"]

_TITLE = r"(?:" + "|".join(sorted((t[0] for t in TITLES), key=len, reverse=True)) + r")\.?\x20"
#: One or more forms of address, as in "Herr Dr. Smith".
_TITLED = rf"(?:{_TITLE}){{1,3}}"
#: Patterns in the order in which they are tried at each place.
KINDS = {
    "email": r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++@[\p{L}\p{N}-]++(?:\.[\p{L}\p{N}-]++)+",
    "ip": r"(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?!\.?\d)",
    "card": r"(?<!\d)(?=[2-6])(?:\d{4}[\x20-]?){3}\d{1,7}(?!\d)",
    "phone": r"(?:\+1[\x20.-]?)?(?<!\d)(?:\(\d{3}\)\x20?|\d{3}[.-])\d{3}[.-]\d{4}(?!\d)|\+(?=(?:[\x20.()-]{0,3}\d){7})\d{1,3}(?:[\x20.-]?\(?\d{1,4}\)?){2,5}(?!\d)",
    "name": r"(?<!\p{L})" + _TITLED + _NAME,
}
ANY = "|".join(f"(?:{pattern})" for pattern in KINDS.values())
#: A quick test that every text with an entity passes.
HINT = r"@|\+\d|\d\.?\d\d|\d\.\d|(?:" + "|".join(t[0] for t in TITLES) + r")[.\x20]"
#: Hexadecimal digits of the keyed digest, two for each character drawn from it.
_DIGEST = 128


def _check_sum(digits: Column, doubled: int) -> Column:
    """The sum that card numbers are checked by; from the right, every second digit is doubled, starting at ``doubled``."""
    numbers = F.transform(F.reverse(F.filter(F.split(digits, ""), lambda c: c != "")), lambda c: c.cast("int"))
    weighed = F.transform(numbers, lambda d, i: F.when(i % 2 == doubled, 2 * d - 9 * (d > 4).cast("int")).otherwise(d))
    return F.aggregate(weighed, F.lit(0), lambda total, d: total + d)


def _kind(match: Column) -> Column:
    """The kind of a match; null for a long number without a card's check digit, which stays as it is."""
    found = F.lit("name")
    for kind in reversed([k for k in KINDS if k != "name"]):
        found = F.when(match.rlike(f"^(?:{KINDS[kind]})$"), kind).otherwise(found)
    return F.when((found != "card") | (_check_sum(F.regexp_replace(match, r"\D", ""), 1) % 10 == 0), found)


def _identity(kind: Column, part: Column, style: Column) -> Column:
    """What stays the same however an entity is written: digits of a number without the country code of
    North America, lower-cased address, or lower-cased word of a name with the name's style."""
    digits = F.regexp_replace(part, r"\D", "")
    return (
        F.when((kind == "phone") & part.startswith("+1"), F.regexp_replace(digits, r"^1(?=\d{10}$)", ""))
        .when(kind.isin("card", "phone"), digits)
        .when(kind == "name", F.concat_ws("|", style, F.lower(_untitled(part))))
        .otherwise(F.lower(part))
    )


def _untitled(name: Column) -> Column:
    return F.regexp_replace(name, f"^{_TITLED}", "")


def _name_forms(matches: Column) -> Column:
    """How the people named in a text may be called there without a title: by the full name or one word of it."""

    def forms(match: Column) -> Column:
        name = _untitled(match)
        words = F.filter(F.split(name, " "), lambda w: w.rlike(r"^\p{Lu}.*[^.]$"))
        return F.transform(F.array_distinct(F.concat(F.array(name), words)), lambda f: F.struct(f.alias("form"), _style(match).alias("style")))

    return F.flatten(F.transform(F.filter(matches, lambda m: m.rlike(f"^{_TITLED}")), forms))


def _untitled_pattern(forms: Column) -> Column:
    """A further branch for ``ANY`` that finds these forms, also in capitals, the longer ones first."""
    names = F.transform(forms, lambda f: F.replace(f["form"], F.lit("."), F.lit("\\.")))
    names = F.sort_array(F.array_union(names, F.transform(names, F.upper)), asc=False)
    return F.when(F.size(forms) > 0, F.concat(F.lit(r"|(?<!\p{L})(?=\p{Lu})(?:"), F.array_join(names, "|"), F.lit(r")(?!\p{L})"))).otherwise("")


def _parts(match: Column) -> Column:
    """The words of a name, the first with its title."""
    title = F.regexp_extract(match, f"^{_TITLED}", 0)
    return F.transform(F.split(_untitled(match), " "), lambda word, i: F.when(i == 0, F.concat(title, word)).otherwise(word))


def _style(match: Column) -> Column:
    style = F.lit(None).cast("string")
    # Of several forms of address, one that tells the gender counts.
    for title, gender, script in sorted(TITLES, key=lambda t: t[1] != "any"):
        style = F.when(match.rlike(rf"^(?:{_TITLE})*?{title}\.?\x20"), f"{gender} {script}").otherwise(style)
    return style


def _drawn(digest: Column, place: Column, many: int) -> Column:
    """A number below ``many`` from the digest at a place."""
    return F.conv(F.substring(digest, F.pmod(2 * place, F.lit(_DIGEST)) + 1, F.lit(2)), 16, 10).cast("int") % many


def _permuted(left: Column, right: Column, left_size: Column, right_size: Column, label: Column) -> Column:
    """A keyed permutation of all pairs of numbers below the two sizes: a Feistel network of eight rounds."""

    def moved(number: Column, size: Column, other: Column, step: Column) -> Column:
        drawn = F.conv(F.left(F.sha2(F.concat_ws("\n", label, step, other), 256), F.lit(14)), 16, 10).cast("bigint")
        return (number + drawn % size) % size

    def round_of(pair: Column, step: Column) -> Column:
        even = step % 2 == 0
        return F.struct(
            F.when(even, moved(pair["left"], left_size, pair["right"], step)).otherwise(pair["left"]).alias("left"),
            F.when(even, pair["right"]).otherwise(moved(pair["right"], right_size, pair["left"], step)).alias("right"),
        )

    return F.aggregate(F.sequence(F.lit(0), F.lit(7)), F.struct(left.cast("bigint").alias("left"), right.cast("bigint").alias("right")), round_of)


def _permuted_digits(digits: Column, label: Column) -> Column:
    """Other digits of the same number; different ones for different digits."""
    size = F.char_length(digits)
    half = F.floor(size / 2).cast("int")
    power = [F.rpad(F.lit("1"), n + 1, F.lit("0")).cast("bigint") for n in (half, size - half)]
    pair = _permuted(F.left(digits, half), F.right(digits, size - half), *power, label)
    return bound(pair, lambda p: F.concat(F.lpad(p["left"].cast("string"), half, F.lit("0")), F.lpad(p["right"].cast("string"), size - half, F.lit("0"))))


def _number_surrogate(kind: Column, identity: Column, key: str) -> Column:
    """Surrogates of phone, card and IP numbers. The first digit and the length stay, and cards get a valid check digit."""
    size = F.char_length(identity)
    label = F.concat_ws("\n", F.lit(key), kind, F.left(identity, F.lit(1)), size)
    phone = F.concat(F.left(identity, F.lit(1)), _permuted_digits(F.substring(identity, F.lit(2), size - 1), label))
    body = F.concat(F.left(identity, F.lit(1)), _permuted_digits(F.substring(identity, F.lit(2), size - 2), label))
    card = bound(body, lambda b: F.concat(b, ((10 - _check_sum(b, 0) % 10) % 10).cast("string")))
    octets = F.transform(F.split(identity, r"\."), lambda o: o.try_cast("int"))
    halves = [256 * F.get(octets, F.lit(i)) + F.get(octets, F.lit(i + 1)) for i in (0, 2)]
    mixed = _permuted(*halves, F.lit(65536), F.lit(65536), F.concat_ws("\n", F.lit(key), kind))
    ip = bound(mixed, lambda p: F.concat_ws(".", *(part for side in ("left", "right") for part in (F.floor(p[side] / 256), p[side] % 256))))
    return F.when(kind == "phone", phone).when(kind == "card", card).when(kind == "ip", ip)


def _surrogate(kind: Column, identity: Column, given: Column, attempt: Column, key: str) -> Column:
    """Surrogates of names and e-mail addresses. Each further attempt makes them longer, so that there are enough for any number."""
    digest = F.sha2(F.concat_ws("\n", F.lit(key), kind, identity, attempt), 512)
    letters = F.split(identity, "")

    def pick(names: list[str], place: Column) -> Column:
        return F.get(F.array(*map(F.lit, names)), _drawn(digest, place, len(names)))

    def several(names: list[str]) -> Column:
        return F.array_join(F.transform(F.sequence(F.lit(1), attempt + 1), lambda i: pick(names, i)), "-")

    def letter(place: Column) -> Column:
        return F.substring(F.lit("abcdefghijklmnopqrstuvwxyz"), _drawn(digest, place, 26) + 1, F.lit(1))

    ending = F.char_length(F.regexp_extract(identity, r"\.[^.]*$", 0))
    address = F.transform(
        letters,
        lambda c, i: F.when((i >= F.char_length(identity) - ending) | c.rlike(r"^[^\p{L}\p{N}]?$"), c)
        .when(c.rlike(r"^\p{N}$"), _drawn(digest, i, 10).cast("string"))
        .otherwise(letter(i)),
    )
    more = F.transform(F.slice(F.sequence(F.lit(0), attempt), 2, attempt + 1), lambda i: letter(_DIGEST // 2 - i))
    name = F.lit(None).cast("string")
    for style in GIVEN:
        word = F.when(given, several(GIVEN[style])).otherwise(several(FAMILY[style]))
        name = F.when(identity.startswith(f"{' '.join(style)}|"), word).otherwise(name)
    return F.when(kind == "email", F.concat(F.array_join(more, ""), F.array_join(address, ""))).otherwise(name)


def _written(match: Column, kind: Column, surrogate: Column) -> Column:
    """The surrogate in the form in which this mention, or word of a name, was written."""
    coded = F.char_length(F.regexp_replace(match, r"\D", "")) > F.char_length(surrogate)
    surrogate = F.when((kind == "phone") & coded, F.concat(F.lit("1"), surrogate)).otherwise(surrogate)
    numbered = F.transform(
        F.split(match, ""),
        lambda c, i: F.when(
            c.rlike(r"^\d$"), F.substring(surrogate, F.char_length(F.regexp_replace(F.substring(match, F.lit(1), i + 1), r"\D", "")), F.lit(1))
        ).otherwise(c),
    )
    initial = F.when(match.endswith("."), F.concat(F.left(surrogate, F.lit(1)), F.lit("."))).otherwise(surrogate)
    written = (
        F.when(kind.isin("card", "phone"), F.array_join(numbered, ""))
        .when(kind == "name", F.concat(F.regexp_extract(match, f"^{_TITLED}", 0), initial))
        .otherwise(surrogate)
    )
    shouted = (F.upper(match) == match) & (F.lower(match) != match) & ~match.endswith(".")
    return F.when(shouted, F.upper(written)).otherwise(written)


def assign_surrogates(entities: DataFrame, key: str) -> DataFrame:
    """Give every distinct entity (``kind``, ``identity``) a surrogate that no other one has.

    ``given`` says where a word of a name stands as a given name; most mentions decide.
    Numbers are permuted at once. Where several names or addresses draw the same surrogate, or one that is
    somebody's real data, the smallest keeps it if it may and only the others draw again.
    """
    mostly = F.coalesce(F.avg(F.col("given").cast("int")) > 0.5, F.lit(False)).alias("given")
    distinct = staged(entities.groupBy("kind", "identity").agg(mostly), "entities")
    drawn_for = F.col("kind").isin("name", "email")
    numbers = distinct.where(~drawn_for).select("kind", "identity", _number_surrogate(F.col("kind"), F.col("identity"), key).alias("surrogate"))
    waiting = distinct.where(drawn_for).withColumn("attempt", F.lit(0))
    real = waiting.select("kind", F.substring_index("identity", "|", -1).alias("plain"), F.lit(True).alias("real")).distinct()
    done = numbers
    taken = None
    while not waiting.isEmpty():
        drawn = waiting.withColumn("surrogate", _surrogate(F.col("kind"), F.col("identity"), F.col("given"), F.col("attempt"), key))
        owners = drawn.groupBy("kind", "surrogate").agg(F.min("identity").alias("owner"))
        checked = drawn.join(owners, ["kind", "surrogate"]).withColumn("plain", F.lower("surrogate")).join(real, ["kind", "plain"], "left")
        free = (F.col("owner") == F.col("identity")) & F.col("real").isNull()
        if taken is not None:
            checked = checked.join(taken, ["kind", "surrogate"], "left")
            free = free & F.col("taken").isNull()
        checked = staged(checked.select("kind", "identity", "given", "attempt", "surrogate", free.alias("free")), "entities")
        settled = checked.where("free").select("kind", "identity", "surrogate")
        done = done.union(settled)
        settled = settled.select("kind", "surrogate", F.lit(True).alias("taken"))
        taken = settled if taken is None else taken.union(settled)
        waiting = checked.where("not free").select("kind", "identity", "given", (F.col("attempt") + 1).alias("attempt"))
    return done


def replace_personal_data(docs: DataFrame, key: str) -> DataFrame:
    """Replace personal data in every whole text by surrogates.

    Finds e-mail addresses, IPv4 addresses, card numbers (13 to 19 digits with a valid check digit), phone
    numbers (seven digits or more with country code, or in North American form) and names of up to four words
    after a form of address. Once a text names somebody so, the full name and each word of it are
    replaced everywhere in that text. A surrogate keeps the form: punctuation, grouping, first digit and
    length of numbers, top-level domain, capitals, and a name's gender and script.
    One entity has one surrogate throughout ``docs``, however it is written, and
    different entities have different ones. Names get theirs word by word, so that
    a person's full name, family name and given name still belong together.

    Returns all columns of ``docs`` with the new ``text``, and ``n_replaced``; an
    existing column of that name is replaced. Null texts stay null. The result
    depends on ``key``, which must be kept secret, and on the set of entities.
    """
    identified = F.struct(F.xxhash64("text").alias("a"), F.hash("text").alias("b"))
    matches = F.when(F.col("text").rlike(HINT), F.regexp_extract_all("text", F.lit(ANY), F.lit(0)))
    texts = docs.select(identified.alias("text_key"), "text", matches.alias("matches")).withColumn("forms", _name_forms(F.col("matches")))
    texts = texts.withColumn("untitled", _untitled_pattern(F.col("forms")))
    everything = F.regexp_extract_all("text", F.concat(F.lit(ANY), "untitled"), F.lit(0))
    texts = texts.select("text_key", "forms", "untitled", F.when(F.col("untitled") == "", F.col("matches")).otherwise(everything).alias("matches"))

    def with_style(match: Column) -> Column:
        called = F.filter("forms", lambda f: F.upper(f["form"]) == F.upper(match))
        return F.struct(match.alias("match"), F.coalesce(_style(match), F.get(called, F.lit(0))["style"]).alias("style"))

    texts = texts.select("text_key", "untitled", F.transform("matches", with_style).alias("matches")).dropDuplicates(["text_key"])
    found = texts.select("text_key", "untitled", F.posexplode("matches").alias("place", "found")).select(
        "text_key", "place", F.when(F.col("place") == 0, F.col("untitled")).alias("untitled"), "found.*", _kind(F.col("found.match")).alias("kind")
    )
    parts = F.when(F.col("kind") == "name", _parts(F.col("match"))).otherwise(F.array("match"))
    given = F.when(F.col("match").rlike(f"^{_TITLED}"), (F.col("part") == 0) & (F.size(parts) > 1))
    words = found.select("*", F.posexplode(parts).alias("part", "word")).withColumn("given", given)
    # Small words of a name stay; like numbers that are no cards, they have no kind.
    words = words.withColumn("kind", F.when((F.col("part") == 0) | ~F.col("word").rlike(r"^\p{Ll}"), F.col("kind")))
    words = words.withColumn("identity", _identity(F.col("kind"), F.col("word"), F.col("style")))
    mentions = staged(words.drop("match", "style"), "mentions")
    surrogates = assign_surrogates(mentions.where("kind is not null"), key)
    new_word = F.when(F.col("surrogate").isNull(), F.col("word")).otherwise(_written(F.col("word"), F.col("kind"), F.col("surrogate")))
    written = F.struct("part", new_word.alias("written"))
    replaced = (
        mentions.join(surrogates, ["kind", "identity"], "left")
        .groupBy("text_key", "place")
        .agg(F.array_sort(F.collect_list(written)).alias("words"), F.max("untitled").alias("untitled"), F.count("surrogate").alias("hits"))
        .select("text_key", "untitled", "hits", F.struct("place", F.array_join("words.written", " ").alias("written")).alias("new"))
        .groupBy("text_key")
        .agg(F.array_sort(F.collect_list("new")).alias("new"), F.max("untitled").alias("untitled"), F.count_if(F.col("hits") > 0).alias("hits"))
        .where("hits > 0")
        .select("text_key", "untitled", "hits", F.col("new.written").alias("new"))
    )
    replacements = beside_texts(staged(replaced, "replacements"))
    text, new = docs["text"], replacements["new"]
    joined = docs.join(replacements, identified == replacements["text_key"], "left")
    pieces = F.zip_with(F.split(text, F.concat(F.lit(ANY), replacements["untitled"]), -1), new, lambda gap, word: F.concat(gap, F.coalesce(word, F.lit(""))))
    values = {
        "text": F.when(new.isNull(), text).otherwise(F.array_join(pieces, "")),
        "n_replaced": F.coalesce(replacements["hits"], F.lit(0)).cast("long"),
    }
    return with_values(joined, docs, values)
