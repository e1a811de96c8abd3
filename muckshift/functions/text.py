"""Text, list and id cleaning as native column expressions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Role-name keywords and the authority type each one means, in rule order:
# tenant administrator, enforcer, disposal group, haulier group, developer
# group, contractor group, driver, fleet lead. The first keyword found wins.
ROLE_KEYWORDS: tuple[tuple[str, int], ...] = (
    ("账套管理员", 1),
    ("执法人员", 3),
    ("处置单位组", 4),
    ("运输单位组", 5),
    ("建设单位组", 6),
    ("施工单位组", 7),
    ("司机", 8),
    ("车队长", 9),
)

# Legacy waste-type codes 5..10 and the new codes 1..6 they become.
WASTE_CODES: dict[int, int] = {5: 1, 6: 2, 7: 3, 8: 4, 9: 5, 10: 6}

LINE_BREAK = "</br>"


def lines_json(text: Column, separator: str = LINE_BREAK) -> Column:
    """Text split on a literal separator, as a JSON array of strings.

    Trailing empty parts are dropped, inner ones kept. NULL gives NULL, ''
    gives ``[""]`` and text made only of separators gives NULL.
    """
    escaped = "".join("\\" + ch if ch in ".^$|?*+()[]{}\\" else ch for ch in separator)
    stripped = F.regexp_replace(text, f"({escaped})+\\z", "")
    only_separators = (text != "") & (stripped == "")
    parts = F.split(stripped, escaped)
    return F.when(text.isNotNull() & ~only_separators, F.to_json(parts))


def recode_code_list(text: Column, mapping: dict[int, int] | None = None,
                     separator: str = ",") -> Column:
    """Recode a comma list of legacy codes item by item.

    Trailing empty items are dropped; each listed code becomes its new code
    and any other number an empty item. If any item is not an unsigned
    decimal number, or the text is NULL, the result is NULL; blank gives ''.
    """
    mapping = mapping or WASTE_CODES
    stripped = F.regexp_replace(text, f"{separator}+\\z", "")
    items = F.split(stripped, separator)
    numeric = F.forall(items, lambda s: s.rlike(r"^[0-9]+\z"))
    lookup = F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])

    def recode(item: Column) -> Column:
        code = F.try_element_at(lookup, item.try_cast("int"))
        return F.coalesce(code.cast("string"), F.lit(""))

    recoded = F.array_join(F.transform(items, recode), separator)
    return (F.when(text.isNull(), F.lit(None).cast("string"))
            .when(stripped == "", F.lit(""))
            .when(numeric, recoded))


def classify_keywords(text: Column, rules: Sequence[tuple[str, int]] = ROLE_KEYWORDS,
                      default: int = 0) -> Column:
    """Value of the first rule whose keyword ``text`` contains; NULL for NULL."""
    expr = None
    for keyword, value in rules:
        cond = text.contains(keyword)
        expr = F.when(cond, F.lit(value)) if expr is None else expr.when(cond, F.lit(value))
    expr = expr.otherwise(F.lit(default)) if expr is not None else F.lit(default)
    return F.when(text.isNotNull(), expr)


def province_code(area: Column) -> Column:
    """First two characters of a region code followed by ``0000``."""
    return F.concat(F.substring(area, 1, 2), F.lit("0000"))


def city_code(area: Column) -> Column:
    """First four characters of a region code followed by ``00``."""
    return F.concat(F.substring(area, 1, 4), F.lit("00"))


def one_level_path(node: Column, parent: Column) -> Column:
    """``/parent/node/``, or ``/node/`` when the parent is NULL or blank."""
    has_parent = parent.isNotNull() & (parent != "")
    return (F.when(has_parent, F.concat(F.lit("/"), parent, F.lit("/"), node, F.lit("/")))
            .otherwise(F.concat(F.lit("/"), node, F.lit("/"))))


def pick_exclusive(a: Column, b: Column) -> Column:
    """``a`` when ``b`` is exactly ''; else ``b`` when ``a`` is ''; else NULL.

    NULL is not blank, so this is not ``coalesce``.
    """
    return F.when(b == "", a).when(a == "", b)


def decimal_int(text: Column, kind: str = "int") -> Column:
    """Text read as an unsigned decimal integer; anything else gives NULL."""
    return F.when(text.rlike(r"^[0-9]+\z"), text.try_cast(kind))


def int_or_zero(text: Column, kind: str = "bigint") -> Column:
    """Integer text; NULL or blank gives 0; other non-numbers give NULL."""
    return (F.when(text.isNull() | (text == ""), F.lit(0).cast(kind))
            .otherwise(decimal_int(text, kind)))


def code_in_range(text: Column, low: int, high: int, missing: int = 0,
                  invalid: int = -1) -> Column:
    """Department-code check: NULL or '' gives ``missing``; a decimal integer
    in ``[low, high]`` stays; any other value gives ``invalid``."""
    value = decimal_int(text, "bigint")
    return (F.when(text.isNull() | (text == ""), F.lit(missing).cast("bigint"))
            .when(value.between(low, high), value)
            .otherwise(F.lit(invalid).cast("bigint")))


def fill_ids(value: Column, generated: Column | None = None) -> Column:
    """Keep an id, or replace NULL with a generated one (by default 32 random
    hex digits, the new platform's id format)."""
    fresh = generated if generated is not None else F.regexp_replace(F.expr("uuid()"), "-", "")
    return F.coalesce(value, fresh)
