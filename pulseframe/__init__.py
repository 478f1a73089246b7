"""pulseframe: health and fitness exports as Spark DataFrame jobs.

Raw ``Record`` elements from phone and wearable exports are landed as text, split into typed,
rule-checked metric tables described by a small registry, and rolled up into heart-rate,
energy and body-weight tables for any number of people. Every step is a plain DataFrame
transformation, so Catalyst plans it and the cluster runs it.
"""

__version__ = "0.1.0"
