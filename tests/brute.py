"""Plain-Python state machines that follow the job rules literally, for small inputs."""

from collections import defaultdict


def fail_bursts(events, within=2, min_fails=2):
    """events: iterable of (seq, user_id, ts, is_fail); one per seq."""
    by_user = defaultdict(list)
    for seq, user, ts, fail in events:
        by_user[user].append((ts, seq, fail))
    out = []
    for user, evs in by_user.items():
        evs.sort()
        burst = None  # [first_seq, first_ts, last_ts, count]
        for ts, seq, fail in evs:
            if burst is not None and ts > burst[1] + within:
                if burst[3] >= min_fails:
                    out.append((user, *burst))
                burst = None
            if burst is None:
                if fail:
                    burst = [seq, ts, ts, 1]
            elif fail:
                burst[2] = ts
                burst[3] += 1
            else:
                burst = None
        if burst is not None and burst[3] >= min_fails:
            out.append((user, *burst))
    return sorted(out)
