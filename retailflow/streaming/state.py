"""Keyed state functions for ``applyInPandasWithState``.

Each function receives one key's rows of a micro-batch (possibly in several
pandas chunks), orders them, updates the key's state and emits rows.  State
never times out: the running values they keep must not expire.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd

VOTE_STATE = "ts_us bigint, part int, off bigint, item string"
VOTE_DELTA_OUT = "itemName string, delta bigint"

PAIR_STATE = "color_off bigint, color string, layout_off bigint, layout string"
PAIR_DELTA_OUT = "color string, delta bigint"

LEVEL_STATE = "level string"
OFFER_OUT = ("src_partition int, src_offset bigint, username string, level string, "
             "purchaseNumber string")


def _rows(pdfs: Iterator[pd.DataFrame]) -> pd.DataFrame:
    return pd.concat(list(pdfs), ignore_index=True)


def vote_delta_fn(key, pdfs, state) -> Iterator[pd.DataFrame]:
    """A customer's vote changes as tally deltas: -1 for the old item, +1 for the new.

    The current vote is the one with the greatest (record time, partition,
    offset) seen so far, whatever the arrival order; a null item withdraws
    it.  Every item named gets a 0 delta so that its tally row exists.
    """
    pdf = _rows(pdfs)
    order = np.lexsort((pdf["src_offset"].to_numpy(), pdf["src_partition"].to_numpy(),
                        pdf["ts_us"].to_numpy()))
    last = pdf.iloc[order[-1]]
    cand = (int(last["ts_us"]), int(last["src_partition"]), int(last["src_offset"]))
    old_item = None
    if state.exists:
        ts, part, off, old_item = state.get
        current = (ts, part, off)
    else:
        current = None
    out = [(item, 0) for item in pdf["itemName"].dropna().unique()]
    if current is None or cand > current:
        new_item = last["itemName"] if pd.notna(last["itemName"]) else None
        state.update((cand[0], cand[1], cand[2], new_item))
        if old_item != new_item:
            if old_item is not None:
                out.append((old_item, -1))
            if new_item is not None:
                out.append((new_item, 1))
    yield pd.DataFrame(out, columns=["itemName", "delta"]).astype({"delta": "int64"})


def pair_delta_fn(key, pdfs, state) -> Iterator[pd.DataFrame]:
    """A user's color counted once while they hold both a color and a layout.

    Rows carry ``side`` ('color' or 'layout'), the offset and the value
    (null for a tombstone or null vote); the record with the greatest offset
    per side wins.  Emits -1 for the color leaving the tally and +1 for the
    one entering it.
    """
    pdf = _rows(pdfs)
    if state.exists:
        c_off, color, l_off, layout = state.get
    else:
        c_off, color, l_off, layout = -1, None, -1, None
    before = color if (color is not None and layout is not None) else None
    for side in ("color", "layout"):
        part = pdf[pdf["side"] == side]
        if part.empty:
            continue
        top = part.loc[part["src_offset"].idxmax()]
        value = top["value"] if pd.notna(top["value"]) else None
        if side == "color" and int(top["src_offset"]) > c_off:
            c_off, color = int(top["src_offset"]), value
        if side == "layout" and int(top["src_offset"]) > l_off:
            l_off, layout = int(top["src_offset"]), value
    state.update((c_off, color, l_off, layout))
    after = color if (color is not None and layout is not None) else None
    out = []
    if before != after:
        if before is not None:
            out.append((before, -1))
        if after is not None:
            out.append((after, 1))
    yield pd.DataFrame(out, columns=["color", "delta"]).astype({"delta": "int64"})


def premium_level_fn(key, pdfs, state) -> Iterator[pd.DataFrame]:
    """Purchases with the level of the user record processed last before them.

    Within a micro-batch, rows are ordered by (record time, user change
    first, offset); the state carries the last user record's level (null
    when that record is not premium) across batches.
    """
    pdf = _rows(pdfs).sort_values(["ts_us", "kind", "src_offset"],
                                  kind="mergesort").reset_index(drop=True)
    carried = state.get[0] if state.exists else None
    is_user = pdf["kind"].to_numpy() == 0
    levels = pdf["level"].to_numpy(dtype=object)
    # Position of the last user change at or before each row (-1: none in this batch).
    last_change = np.maximum.accumulate(np.where(is_user, np.arange(len(pdf)), -1))
    current = np.where(last_change >= 0, levels[np.maximum(last_change, 0)], carried)
    if is_user.any():
        level = levels[last_change[-1]]
        state.update((None if pd.isna(level) else level,))
    buys = ~is_user
    yield pd.DataFrame({"src_partition": pdf["src_partition"].to_numpy()[buys],
                        "src_offset": pdf["src_offset"].to_numpy()[buys],
                        "username": pdf["username"].to_numpy()[buys],
                        "level": [None if pd.isna(v) else v for v in current[buys]],
                        "purchaseNumber": pdf["purchaseNumber"].to_numpy()[buys]})
