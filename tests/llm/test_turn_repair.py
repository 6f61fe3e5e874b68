"""Turn repair against a search through all edits. All turns here are made up for the test."""

import hashlib
import itertools
import random
import re

import pytest

from revisio.llm import turn_repair as tr

SOUND = re.compile(r"(s?(ua)+)?")
SCHEMA = "conv_id long, turn long, role string, text string"


def brute_force(symbols: str) -> tuple[int, str]:
    """Best of all edits of up to three inserts before each turn and at the end."""
    best = None

    def search(rest: str, out: str, cost: int, audit: str) -> None:
        nonlocal best
        if cost > 4 * len(symbols) or not SOUND.fullmatch(out + "a" * (out[-1:] == "u") + "ua" * (out == "s")):
            return
        if not rest and SOUND.fullmatch(out):
            best = min(best or (cost, audit), (cost, audit))
        if len(audit) - len(audit.rstrip("I")) < 3:
            for role in "ua":
                search(rest, out + role, cost + 3, audit + "I")
        if rest:
            search(rest[1:], out, cost + 4, audit + "D")
            if rest[0] != "x":
                extra = 3 * rest[0].isupper()
                if rest[0] not in "oO":
                    search(rest[1:], out + rest[0].lower(), cost + extra, audit + "K")
                for role in "ua":
                    search(rest[1:], out + role, cost + extra + 3, audit + "R")

    search(symbols, "", 0, "")
    return best


@pytest.mark.parametrize("rules", [[], ["ua", "\ue000\ue000", "xa", "us"], ["uu", "aa", "\ue000\ue001"]])
def test_cheapest_edits_match_a_full_search(rules):
    rng = random.Random(7)
    known = tr.transfers(rules)
    short = ["".join(p) for n in range(3) for p in itertools.product("xsuaoSUAO", repeat=n)]
    for symbols in short + ["".join(rng.choices("xsuaoUA", k=rng.randint(3, 6))) for _ in range(150)]:
        assert tr.cheapest_edits(tr.compress(symbols, rules), known) == brute_force(symbols), symbols


def by_hand(turns: list[tuple]) -> dict[int, tuple]:
    """Faults, symbols and repaired turns of small logs, one at a time."""
    result = {}
    for conv in {t[0] for t in turns}:
        rows = [(t, r or "", x or "") for c, t, r, x in turns if c == conv]
        rows.sort(key=lambda r: (r[0] is not None, r[0] or 0, r[1], hashlib.sha256(r[2].encode()).digest()))
        seen, faults, symbols = set(), [], ""
        for _, role, text in rows:
            bare = text.rstrip(" \t\n\v\f\r")
            fault = "blank" if not bare else "duplicate" if (role, text) in seen else "" if bare[-1] in ".!?" else "truncated"
            seen.add((role, text))
            letter = role[:1] if role[:1] in ("s", "u", "a") else "o"
            symbols += "x" if fault in ("blank", "duplicate") else letter.upper() if fault else letter
            faults.append(fault)
        cost, audit = brute_force(symbols)
        numbers = {t for t, _, _ in rows if t is not None}
        gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
        roles = [role[:1] for _, role, _ in rows]
        illegal = sum(a + b not in ("su", "ua", "au") for a, b in itertools.pairwise(roles))
        out, left = [], iter(rows)
        for edit in audit:
            follows = "assistant" if out and out[-1][0] == "u" else "user"
            _, role, text = (0, "", "") if edit == "I" else next(left)
            if edit != "D":
                out.append(f"{role if edit == 'K' else follows}:{text}")
        digest = hashlib.sha256("\n".join(out).encode()).hexdigest()
        counts = [faults.count(f) for f in ("blank", "duplicate", "truncated")]
        result[conv] = (gaps, *counts, illegal, cost, audit, digest)
    return result


def test_logs_match_a_repair_by_hand(spark):
    rng = random.Random(3)
    roles = ["user", "assistant", "system", "tool", "", None, "unknown"]
    texts = ["Yes.", "No", " \t", "", None, "Why?\n", "Long. " * 3000, "é!", "Yes.\x0b", " "]
    turns = [
        (conv, rng.choice([None, 0, 1, 2, 3, 9]), rng.choice(roles), rng.choice(texts))
        for conv in range(60)
        for _ in range(rng.randint(1, 5))
    ]
    table = spark.createDataFrame([(*t, "x") for t in turns], SCHEMA + ", audit string")
    ids = spark.createDataFrame([(c,) for c in range(61)], "conv_id long")
    report = {r.conv_id: tuple(r)[1:] for r in tr.repair_report(table, ids).collect()}
    nothing = (0, 0, 0, 0, 0, 0, "", hashlib.sha256().hexdigest())
    assert report == by_hand(turns) | {60: nothing}


def test_long_log_and_null_ids(spark):
    turns = [(None, n, ("user", "assistant")[n % 2], f"{n}.") for n in range(30_000)]
    plan = tr.plan_repairs(spark.createDataFrame(turns, SCHEMA)).collect()
    assert [(p.conv_id, p.cost, p.audit) for p in plan] == [(None, 0, "K" * 30_000)]


def test_no_turns(spark):
    table = spark.createDataFrame([], SCHEMA)
    assert tr.repair_report(table, table).collect() == []
