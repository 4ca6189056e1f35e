"""Every job of the library by name, for the command line and for tests.

A job is a function ``(spark, base) -> DataFrame`` where ``base`` is the
folder holding the stored Parquet tables.
"""

from __future__ import annotations

from domainlens.plans import (abuse, ages, dns_reports, enrich, feed, ingest, lookups, networks, pages,
                              rechecks, schedules, serving, verdicts)
from domainlens.streaming import jobs as stream_jobs

JOBS = {
    # feed
    "normalize_feed_domains": feed.normalize_feed_domains,
    "public_suffix_split": feed.public_suffix_split,
    "last_label_suffix": feed.last_label_suffix,
    "ipv4_to_int": feed.ipv4_to_int,
    "feed_latest_listing": feed.feed_latest_listing,
    "feed_day_diff": feed.feed_day_diff,
    "listing_history": feed.feed_listing_history,
    "new_domains_by_tld_day": feed.new_domains_by_tld_day,
    "load_counts": feed.load_counts,
    "contact_portfolios": feed.contact_portfolios,
    "abuse_rates": abuse.abuse_rates,
    "lookalike_domains": abuse.lookalike_domains,
    "contact_mail_screening": abuse.contact_mail_screening,
    "shared_address_clusters": feed.shared_address_clusters,
    "resolution_coverage": feed.resolution_coverage,
    "feed_row_quarantine": feed.feed_row_quarantine,
    "approx_distinct_names_by_tld": feed.approx_distinct_names_by_tld,
    "approx_top_addresses": feed.approx_top_addresses,
    # ages
    "domain_age_buckets": ages.domain_age_buckets,
    "approx_age_quantiles": ages.approx_age_quantiles,
    # dns
    "dns_latest_answers": dns_reports.dns_latest_answers,
    "dns_failure_rates": dns_reports.dns_failure_rates,
    "dns_question_plan": dns_reports.dns_question_plan,
    "dns_answer_changes": rechecks.dns_answer_changes,
    "mail_provider_moves": rechecks.mail_provider_moves,
    "dns_lookup_schedule": schedules.dns_lookup_schedule,
    "page_fetch_schedule": schedules.page_fetch_schedule,
    "dns_unanswered_questions": rechecks.dns_unanswered_questions,
    "feed_attach_profile": dns_reports.feed_attach_profile,
    "dns_a_records": dns_reports.dns_a_records,
    "dns_ns_records": dns_reports.dns_ns_records,
    "dns_cname_records": dns_reports.dns_cname_records,
    "dns_mx_records": dns_reports.dns_mx_records,
    "mx_provider": dns_reports.mx_provider,
    "dns_ptr_records": dns_reports.dns_ptr_records,
    "dns_spf_records": dns_reports.dns_spf_records,
    "dns_dmarc_records": dns_reports.dns_dmarc_records,
    "dns_bimi_records": dns_reports.dns_bimi_records,
    "www_profile": dns_reports.www_profile,
    "mail_profile": dns_reports.mail_profile,
    "spf_block_flag": dns_reports.spf_block_flag,
    "mailable_flag": dns_reports.mailable_flag,
    "parked_flag_clean": dns_reports.parked_flag_clean,
    "parked_flag_refresh": dns_reports.parked_flag_refresh,
    "new_domain_flag": dns_reports.new_domain_flag,
    "threat_list_join": dns_reports.threat_list_join,
    "webmail_join": dns_reports.webmail_join,
    "top_rank_join": dns_reports.top_rank_join,
    "create_date_join": dns_reports.create_date_join,
    "tld_join": dns_reports.tld_join,
    "asn_range_join": dns_reports.asn_range_join,
    "hosting_isp_share": dns_reports.hosting_isp_share,
    "one_row_per_domain": dns_reports.one_row_per_domain,
    "mx_status_join": dns_reports.mx_status_join,
    "mx_suffix_override": dns_reports.mx_suffix_override,
    "tld_longest_match": dns_reports.tld_longest_match,
    # lookups
    "build_phishing_domains": lookups.build_phishing_domains,
    "build_malware_domains": lookups.build_malware_domains,
    "build_create_dates": lookups.build_create_dates,
    "lookup_refresh": lookups.lookup_refresh,
    # enrichment
    "enrich_domains": enrich.enrich_domains,
    "crawl_raw_capture": pages.crawl_raw_capture,
    "append_crawl": pages.append_crawl,
    "crawl_error_rows": pages.crawl_error_rows,
    "page_title": pages.page_title,
    "page_description": pages.page_description,
    "parked_page_class": pages.parked_page_class,
    "latest_page_per_domain": pages.latest_page_per_domain,
    "page_language": pages.page_language,
    "language_model_accuracy": pages.language_model_accuracy,
    "page_translation": pages.page_translation,
    "page_profile": pages.page_profile,
    "daily_feed_ingest": ingest.daily_feed_ingest,
    "feed_sized_shards": ingest.feed_sized_shards,
    "feed_equal_shards": ingest.feed_equal_shards,
    "dns_profile_clean": ingest.dns_profile_clean,
    "dns_profile_daily": ingest.dns_profile_daily,
    "dns_profile_refresh": ingest.dns_profile_refresh,
    "daily_update": ingest.daily_update,
    "publish_serving_table": ingest.publish_serving_table,
    "decision_flag": verdicts.decision_flag,
    "mail_block_reasons": verdicts.mail_block_reasons,
    "parking_evidence": verdicts.parking_evidence,
    "mail_provider_share": networks.mail_provider_share,
    "ns_provider_share": networks.ns_provider_share,
    "spf_include_providers": networks.spf_include_providers,
    "dmarc_policy_mix": networks.dmarc_policy_mix,
    "threat_neighbors": networks.threat_neighbors,
    "domain_link_components": networks.domain_link_components,
    "feed_stream_daily_counts": stream_jobs.feed_stream_daily_counts,
    "feed_stream_first_listing": stream_jobs.feed_stream_first_listing,
    "feed_stream_threat_alerts": stream_jobs.feed_stream_threat_alerts,
    "dns_stream_failure_windows": stream_jobs.dns_stream_failure_windows,
    "crawl_stream_parked_counts": stream_jobs.crawl_stream_parked_counts,
    "dns_stream_latest_state": stream_jobs.dns_stream_latest_state,
    "enrich_shards_refresh": enrich.enrich_shards_refresh,
    "domain_lookup_batch": serving.domain_lookup_batch,
    "serving_table_upsert": serving.serving_table_upsert,
}
