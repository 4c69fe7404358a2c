"""Operations of a text corpus pipeline: tokens, fingerprints, duplicates, licences, secrets, quality and toxicity."""
