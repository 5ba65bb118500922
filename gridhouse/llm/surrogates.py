"""Personal data replaced by surrogates that keep its type and form.

The same value gets the same surrogate everywhere, different values get different ones, and no surrogate is
a value that the corpus holds. Surrogates depend on a secret key and can't be turned back without it.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from gridhouse.llm.storage import stored

#: Common given names, by gender and script.
GIVEN_NAMES = {
    "female": "Anna Maria Sofia Emma Olivia Laura Julia Sarah Elena Alice Claire Marie Camille Lucía Carmen Ingrid Emily Jessica Linda Jennifer Susan Karen Nancy Katharina Анна Мария Елена Ольга Наталья Татьяна",
    "male": "John James Robert Michael William David Richard Thomas Daniel Paul Peter Pierre Jean Hans Carlos José Juan Miguel Stefan Klaus Jürgen Luca Marco Andrew Иван Пётр Сергей Алексей Дмитрий Андрей",
}
_TITLES = {"female": "Mrs Ms Miss Frau Madame Señora", "male": "Mr Herr Monsieur Señor", "any": "Dr Prof"}
_SYLLABLES = {
    "latin": "ba be bi bo da de di do fa fe fi ga go ka ke ki ko la le li lo ma me mi mo na ne ni no pa pe ra re ri ro sa se ta te vi",
    "cyrillic": "ба бе би бо да де ди до ка ке ки ко ла ле ли ло ма ме ми мо на не ни но па пе ра ре ри ро са се та те ви ва ве го ду зи ну",
}
_ENDINGS = {"latin": {"female": "na", "male": "n", "surname": "ley"}, "cyrillic": {"female": "на", "male": "н", "surname": "ко"}}

_any = lambda names: "|".join(names.split())
_GIVEN = f"(?:{_any(GIVEN_NAMES['female'])}|{_any(GIVEN_NAMES['male'])})"
_TITLE = f"(?:{'|'.join(_any(t) for t in _TITLES.values())})"
#: Kinds of personal data; in a text the first that fits at a place counts.
PATTERNS = {
    "email": r"(?<![\w.%+-])(?=\w)[\w.%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+",
    "ip": r"(?=\d)(?<![\d.])(?:\d{1,3}\.){3}\d{1,3}(?!\.?\d)",
    "ssn": r"(?=\d)(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])",
    "phone": r"(?=[+(\d])(?<![\d+])(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\)[ .-]?|\d{3}[ .-])\d{3,4}[ .-]?\d{3,4}(?!\d)|(?<!\d)\+\d{1,3}(?:[ .-]?\d){7,12}(?!\d)",
    "card": r"(?=\d)(?<![\d-])\d(?:[ -]?\d){12,18}(?![\d-])",
    "given": rf"(?=\p{{Lu}})(?<!\p{{L}}){_GIVEN}(?!\p{{L}})",
    "surname": rf"(?=\p{{Lu}})(?<=\s)(?<=(?<!\p{{L}}){_GIVEN}\s|(?<!\p{{L}}){_TITLE}\.?\s)\p{{Lu}}[\p{{L}}'-]+",
}
ANY = "|".join(PATTERNS.values())


def _digest(key: str, *parts: Column) -> Column:
    return F.sha2(F.concat_ws("\x1f", F.lit(key), *parts), 512)


def _draw(digest: Column, place: Column | int, below: int) -> Column:
    """A number below ``below`` from four hexadecimal digits of a digest."""
    at = F.lit(place) if isinstance(place, int) else place
    return (F.conv(F.substring(digest, 1, 128).substr(F.pmod(at * 4, F.lit(124)) + 1, F.lit(4)), 16, 10).cast("int") % below).cast("int")


def _same_form(value: Column, digest: Column, kept: Column) -> Column:
    """Letters for letters and digits for digits, but for the first ``kept`` characters."""

    def swap(c: Column, k: Column) -> Column:
        letter = F.char(_draw(digest, k, 26) + F.when(c.rlike("[A-Z]"), 65).otherwise(97))
        return F.when(k < kept, c).when(c.rlike("[0-9]"), _draw(digest, k, 10).cast("string")).when(c.rlike(r"\p{L}"), letter).otherwise(c)

    return F.array_join(F.transform(F.split(value, ""), swap), "")


def _new_name(value: Column, role: Column, digest: Column, turn: Column) -> Column:
    """A name of the same script, gender and capitals; later turns are a syllable longer."""
    result = None
    for script, syllables in _SYLLABLES.items():
        table = F.array(*map(F.lit, syllables.split()))
        body = F.array_join(F.transform(F.sequence(F.lit(0), turn + 1), lambda k: F.element_at(table, _draw(digest, k, len(syllables.split())) + 1)), "")
        ending = F.when(role == "female", _ENDINGS[script]["female"]).when(role == "male", _ENDINGS[script]["male"]).otherwise(_ENDINGS[script]["surname"])
        name = F.initcap(F.concat(body, ending))
        result = name if result is None else F.when(value.rlike(r"\p{IsCyrillic}"), name).otherwise(result)
    return F.when(value.rlike(r"^\p{Lu}{2,}$"), F.upper(result)).otherwise(result)


def _kind(value: Column) -> Column:
    women = F.lit(f"^(?:{_any(GIVEN_NAMES['female'])})$")
    men = F.lit(f"^(?:{_any(GIVEN_NAMES['male'])})$")
    kinds = F.when(F.rlike(value, women), "female").when(F.rlike(value, men), "male")
    for kind in ("email", "ip", "ssn", "phone", "card"):
        kinds = kinds.when(value.rlike(f"^(?:{PATTERNS[kind]})$"), kind)
    return kinds.otherwise("surname")


def _surrogate(value: Column, kind: Column, turn: Column, key: str) -> Column:
    digest = _digest(key, kind, value, turn.cast("string"))
    domain = F.substring_index(value, "@", -1)
    top = F.length(F.substring_index(domain, ".", -1))
    host = domain.substr(F.lit(1), F.length(domain) - top)
    # Short addresses may all be taken, so from the third redraw on each adds a letter.
    longer = F.translate(F.left(digest, F.greatest(turn - 2, F.lit(0))), "0123456789", "ghijklmnop")
    email = F.concat(
        _same_form(F.substring_index(value, "@", 1), digest, F.lit(0)), longer, F.lit("@"),
        _same_form(host, _digest(key, F.lit("host"), domain), F.lit(0)), F.substring_index(domain, ".", -1),
    )
    ip = F.concat_ws(".", *((_draw(digest, k, 254) + 1).cast("string") for k in range(4)))
    country = F.when(value.startswith("+"), F.length(F.regexp_extract(value, r"^\+\d{1,3}(?=\D)", 0))).otherwise(0)
    return (
        F.when(kind == "email", email).when(kind == "ip", ip).when(kind == "phone", _same_form(value, digest, country))
        .when(kind == "card", _same_form(value, digest, F.lit(1))).when(kind == "ssn", _same_form(value, digest, F.lit(0)))
        .otherwise(_new_name(value, kind, digest, turn))
    )


def surrogate_table(spark: SparkSession, values: DataFrame, key: str) -> DataFrame:
    """(value, kind, surrogate) for the distinct ``value`` rows.

    Of the values that would share a surrogate all but the first draw again, and so does one whose surrogate
    is itself a value, until none is left.
    """
    table = values.select("value").distinct().withColumns({"kind": _kind(F.col("value")), "turn": F.lit(0)})
    known = stored(spark, table, "personal-values")
    table = known
    while True:
        table = stored(spark, table.withColumn("surrogate", _surrogate(F.col("value"), F.col("kind"), F.col("turn"), key)), "surrogates")
        place = F.row_number().over(Window.partitionBy("surrogate").orderBy("turn", "value"))
        taken = known.select(F.col("value").alias("surrogate"), F.lit(True).alias("taken"))
        checked = table.withColumn("place", place).join(taken, "surrogate", "left")
        again = (F.col("place") > 1) | F.col("taken").isNotNull()
        if checked.where(again).isEmpty():
            return table.select("value", "kind", "surrogate")
        table = checked.select("value", "kind", (F.col("turn") + again.cast("int")).alias("turn"))


def replace_personal_data(spark: SparkSession, docs: DataFrame, key: str) -> DataFrame:
    """``docs`` (doc_id, text and any other columns) with surrogates in ``text``, and n_entities counted.

    Null and empty texts stay as they are, repeated rows are treated alike, and a column named n_entities is
    replaced. Only texts with personal data are shuffled.
    """
    has = F.coalesce(F.rlike("text", F.lit(ANY)), F.lit(False))
    found = docs.where(has).withColumn("_row_key", F.xxhash64("doc_id", "text"))
    values = found.select("_row_key", "text").distinct().select("_row_key", F.posexplode(F.regexp_extract_all("text", F.lit(ANY), 0)).alias("place", "value"))
    values = stored(spark, values, "personal-data")
    drawn = values.join(surrogate_table(spark, values, key), "value")
    drawn = drawn.groupBy("_row_key").agg(F.array_sort(F.collect_list(F.struct("place", "surrogate"))).alias("_drawn"))
    between = F.split("text", ANY, -1)
    text = F.array_join(F.zip_with(between, F.col("_drawn.surrogate"), lambda a, b: F.concat(a, F.coalesce(b, F.lit("")))), "")
    changed = found.join(drawn, "_row_key").withColumns({"text": text, "n_entities": F.size("_drawn")})
    return docs.where(~has).withColumn("n_entities", F.lit(0)).unionByName(changed.drop("_row_key", "_drawn"))
