"""Two small monthly files of synthetic incidents, and helpers for ingestion tests."""

import os
import time
from pathlib import Path

from tests.archives import HEADER

MAY = [
    "a1,2023-05,R,F,-0.41,51.88,On or near Mill Lane,E001,Luton 001A,Burglary,Open,",
    'a2,2023-05,R,F,-0.42,51.89,"On or near Hall, East",E002,Luton 002B,Burglary,Open,',
    "a3,2023-05,R,F,-0.46,52.13,On or near Oak Road,E003,Bedford 003C,Theft,Closed,",
    "a4,2023-05,R,F,-0.52,51.99,On or near Elm Way,E004,Central Bedfordshire 004D,Theft,Open,",
    "a5,2023-05,R,F,,,No Location,,,Drugs,Open,",
    "a6,2023-05,R,F,-0.75,52.04,Park,E006,Ely,Theft,Closed,",
    "a7,2023-05,R,F,-0.41,51.88,On or near Mill Lane,E001,Luton 001A,Theft,null,",
    ",2023-05,R,F,-0.41,51.88,On or near Mill Lane,E001,Luton 001A,Nuisance,,",
]
JUNE = [
    "a1,2023-06,R,F,-0.41,51.88,On or near Mill Lane,E001,Luton 001A,Burglary,Closed,",
    "a3,2023-06,R,F,-0.46,52.13,On or near Oak Road,E003,Bedford 003C,Theft,,",
    "b1,2023-06,R,F,-0.47,52.14,On or near Fen Drove,E005,Bedford 005A,Theft,Open,",
    ",2023-06,R,F,-0.42,51.89,On or near Kiln Yard,E002,Luton 002B,Drugs,Open,",
    "b2,junk,R,F,x,52.20,On or near Ash Row,E007,Outer District 007A,Theft,NULL,",
]


def land(path: Path, lines: list[str], days_old: int = 0) -> str:
    """Write a street CSV file with a header row and return its path."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in [HEADER, *lines]), encoding="utf-8")
    mtime = time.time() - days_old * 24 * 60 * 60
    os.utime(path, (mtime, mtime))
    return str(path)


def remove_last_batch_log_entry(folder: str, log_name: str = "commits") -> None:
    """Delete a streaming log's last entry to simulate a crash just before it was written."""
    log_dir = Path(folder) / log_name
    last_batch_id = max(
        int(entry.name) for entry in log_dir.iterdir() if entry.name.isdigit()
    )
    (log_dir / str(last_batch_id)).unlink()
    (log_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)
