"""The two production stages as data.

Stage 1 (``process_1``) is watched by sensor A (temperature, vibration) and
stage 2 (``process_2``) by sensor B (pressure, current).  Both stages run the
same operators; only these descriptions differ.
"""

from __future__ import annotations

from dataclasses import dataclass

from stagewise.sources.topics import SENSOR_A, SENSOR_B, TopicSpec


@dataclass(frozen=True)
class Stage:
    number: int
    process: str
    sensor_type: str
    topic: TopicSpec
    # (payload field, attributed column name) of the two measures
    measures: tuple[tuple[str, str], tuple[str, str]]
    # summary column names: mean and max of the first measure, mean of the second, reading count
    avg_first: str
    max_first: str
    avg_second: str
    count: str

    @property
    def equipment_field(self) -> str:
        return self.topic.equipment_field

    @property
    def measure_columns(self) -> tuple[str, str]:
        return (self.measures[0][1], self.measures[1][1])

    def col(self, suffix: str) -> str:
        """Summary column name such as ``process_1_start``."""
        return f"{self.process}_{suffix}"


STAGE_1 = Stage(
    number=1,
    process="process_1",
    sensor_type="A",
    topic=SENSOR_A,
    measures=(("value_temp", "value_temp"), ("value_vibration", "value_vibration")),
    avg_first="avg_temp_a",
    max_first="max_temp_a",
    avg_second="avg_vibration_a",
    count="cnt_sensor_a",
)

STAGE_2 = Stage(
    number=2,
    process="process_2",
    sensor_type="B",
    topic=SENSOR_B,
    measures=(("pressure", "pressure"), ("current", "current_value")),
    avg_first="avg_pressure_b",
    max_first="max_pressure_b",
    avg_second="avg_current_b",
    count="cnt_sensor_b",
)

STAGES = (STAGE_1, STAGE_2)
