"""The persisted warehouse: raw history (bronze), typed tables (silver) and the serving layer (gold)."""
