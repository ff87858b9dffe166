"""Input and output paths for the batch jobs."""

from __future__ import annotations

from dataclasses import dataclass


def csv_path(input_dir: str, table: str) -> str:
    """Return the path of a raw table, which may be a single CSV file or a folder of CSV files."""
    return f"{input_dir}/data_csv/{table}.csv"


@dataclass(frozen=True)
class OutputLayout:
    """Dataset paths under an output folder."""

    out: str

    def dataset(self, name: str) -> str:
        return f"{self.out.rstrip('/')}/{name}"

    @property
    def curated_folder(self) -> str:
        return self.dataset("curated_parquet")

    def curated(self, table: str) -> str:
        return f"{self.curated_folder}/{table}.parquet"

    def current(self, table: str) -> str:
        """Return the path of a curated table with later deliveries merged in."""
        return self.dataset(f"current/{table}")

    def quarantine(self, name: str) -> str:
        return self.dataset(f"quarantine/{name}")

    @property
    def cases(self) -> str:
        return self.dataset("cases")

    @property
    def doctor_summary(self) -> str:
        return self.dataset("summary_by_doctor")

    @property
    def monthly_cases(self) -> str:
        return self.dataset("appts_by_month")

    @property
    def report(self) -> str:
        return self.dataset("hospital_report")

    @property
    def knowledge(self) -> str:
        return self.dataset("kb")

    @property
    def classifier(self) -> str:
        return self.dataset("domain_classifier.json")

    @property
    def training_set(self) -> str:
        return self.dataset("training_set")
