SELECT account_id, tenant_id, oauth_client_id, campaign_id FROM chosen
