"""Made-up mail files that land in a watched folder, delivery by delivery."""

import os

# Works off what has landed, then stops.
ONCE = {"availableNow": True}


def land(folder, delivery, files, landed):
    """Write made-up mail files of one delivery, all landed at the same time."""
    os.makedirs(os.path.join(folder, f"batch-{delivery}"))
    for name, content in files.items():
        path = os.path.join(folder, f"batch-{delivery}", name)
        with open(path, "w", encoding="utf-8") as handle:
            handle.write(content)
        os.utime(path, (landed, landed))
