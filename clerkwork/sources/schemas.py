"""Declared schemas of the input tables. Nothing is inferred from data."""

TABLES = {
    # Employee master. pren: employee number; prer: company; prl01..prl04: company, business unit, dept and
    # location; prsec: security class; prdhah, prtedh: rehire and termination day, 0 if none.
    "hr_employees": """
        pren string, prer string, prcnm string, prcknm string, prfnm string, prlnm string,
        prl01 string, prl02 string, prl03 string, prl04 string, prpos string, prtitl string,
        prsec string, preml1 string, prdhah int, prdohe date, prdhae date, prtede date, prtedh int""",
    # Maps an employee (sper, spen) to a supervisor (spsper, spspen).
    "hr_supervisors": "spen string, sper string, spsper string, spspen string, spspnm string",
    # Payroll master. emes: person ID; emcm: company without its leading 0; empid: employee number;
    # emjbcd, emjbds: job code and detail; emests: status; emspes: the supervisor's emes.
    "pay_employees": """
        emes bigint, emcm string, empid string, emfn string, emln string, emmail string,
        emdhir int, embday int, emjbcd string, emjbds string, emdcg string, emests string,
        emdept string, empco string, emspes bigint,
        control_groups array<struct<pccgp: string, pcdiv: string, pcexpd: string>>,
        attrs array<struct<attr: string, txt: string>>""",
    # Establishments. elfut3 contains seven fixed-width fields.
    "hr_locations": """
        elunt string, eler string, ellocation string, eladdress string, eladd2 string,
        elcity string, elstate string, elzip string, elcounty string, elactivity string,
        elfut3 string, eltl1 string, eludlp string, elfut2 string, elsic string""",
    # Code and parameter lists. cdtype: list type; cder: company; cdfive: code; cddesc: value.
    "hr_codes": "cdtype string, cder string, cdfive string, cddesc string, cdexpd string",
    "site_objects": """
        object_id bigint, site_id bigint, parent_id bigint, list_id bigint, kind string,
        fs_type string, item_no int, title string, file_name string, web_url string,
        web_path string, object_path string, form_path string, has_unique boolean, is_hidden boolean,
        assignments array<struct<
            principal_type: string, login_name: string, title: string, levels: array<string>>>""",
    "site_users": """
        site_id bigint, login_name string, title string, is_site_admin boolean, group_names array<string>""",
    "crawl_pages": """
        fetch_id bigint, spider string, host string, url string, is_start boolean,
        form_data string, http_status int, fetched_at timestamp_ntz, body string""",
    "share_entries": """
        full_path string, is_folder boolean, size_bytes bigint, modified_at timestamp_ntz,
        acl array<struct<
            identity_ref: string, access_type: string, is_inherited: boolean,
            inheritance_flags: string, propagation_flags: string>>,
        body string, payload binary""",
    "ledger_events": """
        event_id bigint, ledger_id bigint, event_time timestamp_ntz, event_kind string,
        txn_id bigint, txn_text string, amount_text string""",
    "patch_updates": """
        local_update_id bigint, title string, product string, released_at timestamp_ntz,
        expires_at timestamp_ntz, approval string, superseded_by bigint, content_files array<string>""",
    "host_services": """
        machinename string, polled_at timestamp_ntz, service_name string, displayname string,
        service_status string, requiredservices array<string>""",
    # Security report rows with the user's position, and the permissions granted by each report title.
    "audit_access": "audit_id bigint, user_id bigint, position_number string, report_title string",
    "audit_titles": "report_title string, permission_name string",
    "documents": "doc_id bigint, text string",
}
