"""ecgframe: Spark-native preparation of 12-lead ECG datasets.

The library turns raw ECG study tables (record lists, machine statements,
diagnosis labels, PTB-XL style records, WFDB headers, decoded waveforms and
report translation logs) into labelled, split, text-enriched training data.
Every job is a composition of DataFrame operations; NumPy runs only inside
Arrow-batched tasks for signal kernels (FFT resampling, beat detection).

Sub-packages:
    sources    -- declared-schema table readers, header parsing, exporters
    functions  -- Column expressions (text clean-up, code parsing, signal math)
    operators  -- DataFrame -> DataFrame building blocks (labels, splits, ...)
    plans      -- end-to-end jobs composed from operators
    streaming  -- incremental, restartable jobs on Structured Streaming
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
