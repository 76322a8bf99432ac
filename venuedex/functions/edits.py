"""Edit distance expressions that scale to very long strings."""

from venuedex.functions.sql import let

# Spark's built-in levenshtein is quadratic in the string length regardless of the threshold. Above this many
# characters per allowed edit, Ukkonen's algorithm is faster.
_LONG_PER_EDIT = 500
_UNREACHED = -(1 << 30)
_STEPS = ", ".join(str(1 << power) for power in reversed(range(29)))


def bounded_levenshtein(a: str, b: str, max_distance: str) -> str:
    """Return the exact Levenshtein distance between two strings in code points, or -1 if above ``max_distance``."""
    is_long = f"length({a}) > {_LONG_PER_EDIT}L * ({max_distance} + 1)"
    return f"IF({is_long}, {_ukkonen_distance(a, b, max_distance)}, levenshtein({a}, {b}, {max_distance}))"


def _ukkonen_distance(a: str, b: str, max_distance: str) -> str:
    """Compute the bounded edit distance with the banded diagonal algorithm (Ukkonen, 1985).

    For each edit count, track the furthest offset in ``a`` reached on each diagonal of the band. After an edit, each
    diagonal is extended by the longest common prefix, found by binary search. The strings are encoded as UTF-32 so
    that characters can be addressed directly by byte offset.
    """
    max_offset = "least(_pair.n, _pair.m - _diagonal)"
    is_equal = """substring(_pair.a, 4 * _at + 1, 4 * _step)
        = substring(_pair.b, 4 * (_at + _diagonal) + 1, 4 * _step)"""
    increment = f"IF(_at + _step <= {max_offset} AND {is_equal}, _step, 0)"
    match_end = f"aggregate(array({_STEPS}), _from, (_at, _step) -> _at + {increment})"
    prev_offsets = [
        f"get(_state.reach, _diagonal + {max_distance} + {shift})"
        for shift in (-1, 0, 1)
    ]
    start_offset = f"least(greatest({prev_offsets[0]}, {prev_offsets[1]} + 1, {prev_offsets[2]} + 1), {max_offset})"
    furthest_offset = let(
        "_from",
        start_offset,
        f"IF(_from < greatest(0, -_diagonal), {_UNREACHED}, {match_end})",
    )
    band = f"sequence(-{max_distance}, {max_distance})"
    is_done = f"get(_state.reach, _pair.m - _pair.n + {max_distance}) = _pair.n"
    next_state = f"struct(_edits AS edits, transform({band}, _diagonal -> {furthest_offset}) AS reach)"
    distance = f"""aggregate(
        sequence(0, {max_distance}),
        struct(-1 AS edits, transform({band}, _diagonal -> IF(_diagonal = 0, -1, {_UNREACHED})) AS reach),
        (_state, _edits) -> IF({is_done}, _state, {next_state}),
        _state -> IF({is_done}, _state.edits, -1))"""
    encoded_pair = f"struct(encode({a}, 'UTF-32') AS a, encode({b}, 'UTF-32') AS b, length({a}) AS n, length({b}) AS m)"
    return let("_pair", encoded_pair, distance)
