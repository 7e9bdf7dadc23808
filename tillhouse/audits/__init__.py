"""Raw data audits: records the loads would drop, numbering errors and document lineage."""
