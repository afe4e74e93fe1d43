"""E-mail code verification as a stateful stream.

State per address (matched exactly) is its pending code.  An 'issue' sets
it; a 'verify' succeeds when it equals the pending code, which a success
clears; addresses without a pending code take no state.  Events of one
address are applied in ``seq`` order inside each micro-batch; Spark keeps the
state between batches and in the checkpoint.

With ``valid_seconds`` codes expire: a later try fails, and a timer in event
time removes the state of an address that nobody uses again.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import chain, repeat
from operator import itemgetter

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from fleetlens.streaming.sinks import write_batch

OUTPUT_SCHEMA = "seq long, email string, code string, verified boolean"
STATE_SCHEMA = "pending string"
EXPIRING_STATE_SCHEMA = "pending string, expires long"
#: How far events may be behind the latest one while codes expire; those further behind are left out.
LATE_BY = "1 day"


def code_rules(valid_seconds: int | None) -> Callable[[tuple, Iterator[pd.DataFrame], GroupState], Iterator[pd.DataFrame]]:
    """What happens to one address: its events in seq order against its pending code."""

    def rows(batch: pd.DataFrame) -> Iterator[tuple]:
        return zip(batch["seq"], batch["action"], batch["code"], repeat(None) if valid_seconds is None else batch["at"])

    def apply(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        if state.hasTimedOut:
            state.remove()
            return
        (email,) = key
        pending, expires = (*state.get, None)[:2] if state.exists else (None, None)
        # Most addresses have a few events, for which making and sorting another DataFrame takes longer than the rules.
        events = sorted(chain.from_iterable(map(rows, batches)), key=itemgetter(0))
        out_seq, out_code, out_ok = [], [], []
        for seq, action, code, at in events:
            code = None if code is None or (isinstance(code, float) and pd.isna(code)) else code
            if action == "issue":
                pending = code
                expires = None if valid_seconds is None else int(at) + valid_seconds * 1000
            elif action == "verify":
                ok = pending is not None and code is not None and code == pending and (expires is None or at <= expires)
                if ok:
                    pending = None
                out_seq.append(int(seq))
                out_code.append(code)
                out_ok.append(ok)
        if pending is None:
            if state.exists:
                state.remove()
        elif valid_seconds is None:
            state.update((pending,))
        else:
            state.update((pending, expires))
            state.setTimeoutTimestamp(max(expires, state.getCurrentWatermarkMs()) + 1)
        if out_seq:
            yield pd.DataFrame({"seq": out_seq, "email": [email] * len(out_seq), "code": out_code, "verified": out_ok})

    return apply


def verify_stream(events: DataFrame, out_path: str, checkpoint: str, trigger: dict | None = None, valid_seconds: int | None = None):
    """Start the stream over ``events`` (a streaming DataFrame of code_events).

    Without ``valid_seconds`` codes never expire.  A checkpoint belongs to
    one of the two ways.  Every column is converted anew for each address,
    so only those that the rules read are kept.
    """
    used = ["email", "seq", "action", "code"]
    if valid_seconds is None:
        timed = events.select(*used)
        schema, timeout = STATE_SCHEMA, GroupStateTimeout.NoTimeout
    else:
        moment = F.col("ts").cast("timestamp")
        timed = events.select(*used, F.unix_millis(moment).alias("at"), moment.alias("_moment")).withWatermark("_moment", LATE_BY)
        schema, timeout = EXPIRING_STATE_SCHEMA, GroupStateTimeout.EventTimeTimeout
    verdicts = timed.groupBy("email").applyInPandasWithState(code_rules(valid_seconds), OUTPUT_SCHEMA, schema, "append", timeout)

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, out_path, batch_id)

    writer = verdicts.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).start()
