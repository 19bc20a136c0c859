"""Declared schemas of the warehouse tables, used for streaming reads."""

TABLE_SCHEMAS = {
    "app_events": """
        device_id string, event_time timestamp_ntz, event_name string, app_version string,
        flow string, received_at timestamp_ntz""",
    "app_installs": """
        device_id string, install_time timestamp_ntz, install_date date, platform string,
        media_source string, campaign string, received_at timestamp_ntz""",
    "app_uninstalls": """
        device_id string, customer_user_id string, event_time timestamp_ntz, event_date date,
        media_source string, campaign string""",
    "calendar_bookings": """
        booking_id bigint, meeting_scheduled_by string, meeting_name string,
        created_at timestamp_ntz, start_time timestamp_ntz, is_cancelled boolean,
        is_rescheduled boolean""",
    "customer_data": """
        id bigint, customer_code string, category_id int, request string, response string,
        params string, is_active boolean, created_at timestamp_ntz,
        last_updated_at timestamp_ntz""",
    "customer_master": """
        customer_id string, device_id string, customer_name string, mobile_number string,
        member_id string, app_version string, platform string, media_source string,
        campaign string, system_status string, internal_test_tagging string, install_date date,
        registration_date date, score_completed_at timestamp_ntz, agreement_signed_date date,
        discovery_booking_date date, discovery_appointment_date date,
        discovery_meeting_status string, meeting_remark string, plan_appointment_date date,
        plan_meeting_status string, plan_ready_date date, plan_sent_date date,
        quarterly_meeting_date date, quarterly_meeting_status string, latest_quarterly_date date,
        latest_quarterly_status string, assets_advised double, income_lac double, age int""",
    "customer_profile": """
        profile_id bigint, user_code string, member_id string, pan_name string,
        mobile_number string, email string, pan_no string, occupation string, remarks string,
        created_at timestamp_ntz,
        verified_details array<struct<
            dob: date, nationality: string, resident_status: string, is_active: boolean>>,
        addresses array<struct<
            address_type: string, address_line_1: string, address_line_2: string,
            address_line_3: string, city: string, pincode: string, state_name: string,
            address_proof: string, address_proof_ref: string, address_proof_date: string,
            is_active: boolean>>,
        alert_counts array<int>""",
    "document_uploads": """
        upload_id bigint, user_code string, uploader_role string, is_shared boolean,
        doc_type string, file_name string, file_kb bigint, created_at timestamp_ntz""",
    "email_log": """
        email string, subject string, log_type string, delivery_status string,
        created_at timestamp_ntz""",
    "landed_files": """
        file_id bigint, account_id bigint, feed string, filename string, file_size bigint,
        file_updated timestamp_ntz, body string""",
    "lookups": "list_name string, code string, caption string, sort_order int",
    "payment_transactions": """
        payment_id bigint, user_code string, transaction_id string,
        merchant_transaction_id string, amount decimal(12,2), gateway string,
        transaction_type string, payment_status string, narration string,
        invoice_doc_link string, current_cycle int, is_active boolean, is_success boolean,
        created_at timestamp_ntz""",
}
