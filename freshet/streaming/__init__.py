"""Streaming jobs that incrementally update tables as downloads arrive.

Downloads can arrive arbitrarily late, so a watermark could never evict state. The jobs therefore
keep no state in the executors. State is stored in date-partitioned tables, and each micro-batch
reads and writes only the affected dates.
"""
