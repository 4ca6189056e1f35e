-- over both resolver runs: enrich_domains
