SELECT id, variant FROM c_variants
