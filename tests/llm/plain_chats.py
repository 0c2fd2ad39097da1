"""Pure-Python reference implementations of the source audit and conversation repair."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from itertools import pairwise, product

VALID_ROLES_PATTERN = re.compile("(s?(ua)+)?")


def audit_sources(docs, min_documents=10, top_terms=10) -> list[tuple]:
    """Return the audit rows for (language, source, text) tuples."""
    term_counts = defaultdict(lambda: defaultdict(Counter))
    doc_frequencies = defaultdict(Counter)
    rows = []
    for lang, source, text in docs:
        terms = [
            term.encode().lower()
            for term in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")
        ]
        term_counts[lang or ""][source or ""].update(terms)
        doc_frequencies[lang or ""].update(set(terms))
    for lang, sources in term_counts.items():
        vocabulary = [
            term for term, n in doc_frequencies[lang].items() if n >= min_documents
        ]

        def compute_distribution(counts):
            total = sum(counts[term] for term in vocabulary) + 2 * len(vocabulary)
            return {
                term: 1 + 10**9 * (counts[term] + 2) // total for term in vocabulary
            }

        def term_divergence(p, q):
            return (p - q) ** 2 // (p + q)

        overall_probs, source_probs = compute_distribution(
            sum(sources.values(), Counter())
        ), {name: compute_distribution(counts) for name, counts in sources.items()}
        for name, probs in source_probs.items():
            pairs = {
                other.encode(): sum(
                    term_divergence(probs[t], source_probs[other][t])
                    for t in vocabulary
                )
                for other in source_probs
                if other != name
            }
            terms = {
                t: term_divergence(probs[t], overall_probs[t])
                for t in vocabulary
                if sources[name][t] and probs[t] > overall_probs[t]
            }
            for part, values, limit in (
                ("pair", pairs, None),
                ("term", terms, top_terms),
            ):
                ranked = sorted(values, key=lambda item: (-values[item], item))[:limit]
                rows += [
                    (lang, name, part, item.decode(), values[item], rank)
                    for rank, item in enumerate(ranked, 1)
                ]
    return sorted(rows)


def sort_turns(rows) -> list[tuple]:
    """Sort (turn, role, text) tuples into conversation order, treating null roles and texts as empty."""
    filled = ((turn, role or "", text or "") for turn, role, text in rows)
    return sorted(
        filled,
        key=lambda row: (row[0] is not None, row[0], row[1].encode(), row[2].encode()),
    )


def faults(rows) -> list[str | None]:
    """Return the first matching fault, or None, for each row of a sorted conversation."""
    row_faults, seen = [], set()
    for _, role, text in rows:
        non_whitespace = re.findall(r"[^\x20\x09-\x0D]", text)
        checks = {"blank": not non_whitespace, "duplicate": (role, text) in seen}
        checks["truncated"] = bool(non_whitespace) and non_whitespace[-1] not in ".!?"
        row_faults.append(
            next((name for name, applies in checks.items() if applies), None)
        )
        seen.add((role, text))
    return row_faults


def _get_edit_candidates(row, fault) -> list[tuple[int, str, list[tuple]]]:
    penalty, (turn, _, text) = 3 * (fault == "truncated"), row
    keep_or_relabel = [
        (penalty, "K", [row]),
        *((3 + penalty, "R", [(turn, role, text)]) for role in ("user", "assistant")),
    ]
    return [(4, "D", []), *([] if fault in ("blank", "duplicate") else keep_or_relabel)]


_INSERT_CANDIDATES = [
    (3 * n, "I" * n, [(None, role, "") for role in roles])
    for n in range(3)
    for roles in product(("user", "assistant"), repeat=n)
    if len(set(roles)) == n
]


def find_best_edits(rows, exhaustive=False) -> tuple[int, str, list[tuple]]:
    """Return the cost, audit string and repaired turns of the minimum-cost edit script.

    Unless ``exhaustive`` is set, each step keeps only the cheapest partial script ending in each role.
    """

    def get_role_initials(script):
        return "".join(role[:1] or "?" for _, role, _ in script[2])

    scripts = [(0, "", [])]
    for candidates in [
        _INSERT_CANDIDATES,
        *(
            step
            for pair in zip(rows, faults(rows))
            for step in (_get_edit_candidates(*pair), _INSERT_CANDIDATES)
        ),
    ]:
        scripts = [
            tuple(a + b for a, b in zip(script, edit))
            for script in scripts
            for edit in candidates
        ]
        scripts = [
            script
            for script in scripts
            if re.fullmatch("s?(ua)*u?", get_role_initials(script))
        ]
        if not exhaustive:
            min_costs = {
                get_role_initials(script)[-1:]: script[0]
                for script in sorted(scripts, key=lambda s: -s[0])
            }
            cheapest = sorted(
                (s for s in scripts if s[0] == min_costs[get_role_initials(s)[-1:]]),
                key=lambda s: s[1],
            )
            scripts = list(
                {
                    get_role_initials(script)[-1:]: script
                    for script in reversed(cheapest)
                }.values()
            )
    return min(
        (
            script
            for script in scripts
            if VALID_ROLES_PATTERN.fullmatch(get_role_initials(script))
        ),
        key=lambda s: s[:2],
    )


def repair(rows, exhaustive=False) -> tuple:
    """Return the gap, blank, duplicate, truncated and illegal counts, then the :func:`find_best_edits` result."""
    rows = sort_turns(rows)
    turn_numbers = {turn for turn, _, _ in rows} - {None}
    n_gaps = (
        max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
        if turn_numbers
        else 0
    )
    n_illegal = sum(
        f"{a[1][:1]}>{b[1][:1]}" not in ("s>u", "u>a", "a>u") for a, b in pairwise(rows)
    )
    fault_counts = map(faults(rows).count, ("blank", "duplicate", "truncated"))
    return n_gaps, *fault_counts, n_illegal, *find_best_edits(rows, exhaustive)
